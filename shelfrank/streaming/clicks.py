"""Streaming jobs that validate and aggregate clicks.

A key may be redelivered at any time, and a late click still counts towards its event-time hour. State
therefore cannot be evicted by a watermark: use the RocksDB state store, as `build_session` does.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.scalars import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    epoch_micros,
    floor_div,
    truncate_to_hour,
)
from shelfrank.operators.clicks import select_valid_clicks, validate_records
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.serving import stored_goods
from shelfrank.operators.staging import Staged, stage
from shelfrank.operators.time_windows import sums_after
from shelfrank.params import require_at_least
from shelfrank.session import run_concurrently
from shelfrank.sources.published import Outputs
from shelfrank.sources.tables import Source, read_stream, read_table
from shelfrank.streaming.records import (
    read_validated_stream,
    deduplicate_stream,
    read_record_stream,
)
from shelfrank.streaming.runner import (
    BATCH_FILES,
    run_available_now,
    run_foreach_batch,
    summed_table,
    read_affected_partitions,
    open_upsert_table,
)


def stream_click_ingest(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Append validated clicks to `live_clicks` as raw records arrive, and quarantine invalid records.

    The table's two partitions, `status=accepted` and `status=quarantined`, are committed together.
    Quarantined rows include the raw value and the rejection reason.
    """
    outputs = Outputs(spark, output)
    path = f"{outputs.folder}/live_clicks"
    status_expr = "nvl2(reason, 'quarantined', 'accepted') AS status"
    records = read_validated_stream(spark, source, batch_files).selectExpr(
        "*", status_expr
    )
    run_available_now(
        records.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", path),
        outputs,
        "live_clicks",
    )
    return select_valid_clicks(
        spark.read.schema(records.schema).parquet(path).filter("status = 'accepted'")
    )


def stream_goods_hourly_clicks(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Maintain click and distinct user counts per item and hour in `hourly_clicks`."""
    outputs = Outputs(spark, output)
    schema = "gid string, hour_start timestamp_ntz, clicks bigint, users bigint"
    table = open_upsert_table(outputs, "hourly_clicks", schema, "gid", "hour_start")
    clicks = select_valid_clicks(
        validate_records(
            read_record_stream(spark, source, batch_files).filter(
                "event_time IS NOT NULL"
            )
        )
    )
    # Unpivot each record into a click row and a user row, so one deduplication serves both distinct counts.
    unpivot_expr = "stack(2, true, store_key, false, uid) AS (is_click, name)"
    unpivoted = clicks.selectExpr(
        "gid", f"{truncate_to_hour('event_time')} AS hour_start", unpivot_expr
    )
    counts = (
        deduplicate_stream(unpivoted, *unpivoted.columns)
        .groupBy("gid", "hour_start")
        .agg(
            F.expr("count_if(is_click) AS clicks"),
            F.expr("count_if(NOT is_click) AS users"),
        )
    )
    run_foreach_batch(
        counts,
        outputs,
        "hourly_clicks",
        lambda batch, batch_id: table.append(batch.frame, batch_id),
        "update",
    )
    return table.read()


def _explode_days(events: DataFrame, first: int, last: int) -> DataFrame:
    """Return, as `micros`, the start of every day from `first` to `last` microseconds after each event."""
    day_bounds = ", ".join(
        floor_div(f"micros + {offset}L", MICROS_PER_DAY) for offset in (first, last)
    )
    return events.selectExpr(f"explode(sequence({day_bounds})) AS day").selectExpr(
        f"day * {MICROS_PER_DAY} AS micros"
    )


def stream_request_clicks(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batch_files: int = BATCH_FILES,
    span_minutes: int = 30,
) -> DataFrame:
    """Count the clicks after each recommendation request, in total and on the user's stored recommendations.

    Either side may arrive late, so each batch updates `request_outcomes` by matching new clicks against
    all requests so far, and new requests against clicks from previous batches.
    """
    require_at_least(1, span_minutes=span_minutes)
    outputs = Outputs(spark, output)
    count_columns = ["clicks", "listed_clicks"]
    span_micros = span_minutes * MICROS_PER_MINUTE
    count_clicks_after = partial(
        sums_after, amounts=count_columns, span_seconds=span_minutes * 60
    )
    open_daily_table = partial(
        outputs.table, part=f"int({floor_div('micros', MICROS_PER_DAY)})"
    )
    past_requests = open_daily_table(
        "seen_requests", "request_id bigint, uid string, micros bigint"
    )
    past_clicks = open_daily_table(
        "seen_clicks", "uid string, micros bigint, clicks bigint, listed_clicks bigint"
    )
    schema = "request_id bigint, uid string, clicks bigint, listed_clicks bigint"
    outcomes = summed_table(
        outputs, "request_outcomes", schema, "request_id", "uid", keep_zeros=True
    )
    recommendations = stored_goods(read_table(spark, source, "recommend_store"))
    listed_items = stage(
        recommendations.selectExpr("uid", "gid", "true AS listed").distinct()
    )

    def process_batch(batch: Staged, batch_id: int) -> None:
        requests = batch.frame.filter("request_id IS NOT NULL").select(
            "request_id", "uid", "micros"
        )
        clicks = join_dimension(
            batch.frame.filter("request_id IS NULL"),
            listed_items,
            ["uid", "gid"],
            "left",
        ).selectExpr(
            "uid", "micros", "1L AS clicks", "IF(listed, 1L, 0L) AS listed_clicks"
        )
        deltas = requests.selectExpr("*", "0L AS clicks", "0L AS listed_clicks")
        candidate_requests = read_affected_partitions(
            past_requests, batch_id, _explode_days(clicks, -span_micros, 0)
        )
        deltas = deltas.union(
            count_clicks_after(requests.union(candidate_requests), clicks)
        )
        if past_clicks.versions(batch_id):
            candidate_clicks = read_affected_partitions(
                past_clicks, batch_id, _explode_days(requests, 0, span_micros)
            )
            deltas = deltas.union(count_clicks_after(requests, candidate_clicks))
        totals = deltas.groupBy("request_id", "uid").agg(
            *(F.sum(column).alias(column) for column in count_columns)
        )
        writes = ((outcomes, totals), (past_requests, requests), (past_clicks, clicks))
        run_concurrently(
            spark, *(partial(table.append, df, batch_id) for table, df in writes)
        )

    micros_expr = f"{epoch_micros('event_time')} AS micros"
    predict_requests = read_stream(spark, source, "store_requests", batch_files).filter(
        "request_kind = 'predict'"
    )
    events = predict_requests.selectExpr(
        "request_id", "request_arg AS uid", micros_expr
    ).unionByName(
        select_valid_clicks(
            read_validated_stream(spark, source, batch_files)
        ).selectExpr("uid", "gid", micros_expr),
        allowMissingColumns=True,
    )
    run_foreach_batch(
        events.filter("uid IS NOT NULL AND micros IS NOT NULL"),
        outputs,
        "request_outcomes",
        process_batch,
    )
    return outcomes.read()
