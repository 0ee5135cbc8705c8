"""Streaming jobs that update served recommendations between batch runs."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import serving
from shelfrank.operators.blending import stage_lists
from shelfrank.operators.clicks import select_valid_clicks, validate_records
from shelfrank.operators.content import top_matches_per_user, build_seeds
from shelfrank.operators.ranking import (
    explode_match_lists,
    merge_lists,
    explode_user_lists,
)
from shelfrank.operators.staging import Staged, stage
from shelfrank.operators.titles import select_titles, deduplicate_and_repartition_titles
from shelfrank.params import DEFAULTS, Params
from shelfrank.plans.steps import load_matcher, open_serving_store, read_titles
from shelfrank.sources.published import Outputs
from shelfrank.sources.tables import Source, read_stream
from shelfrank.streaming.records import read_record_stream
from shelfrank.streaming.runner import (
    BATCH_FILES,
    run_foreach_batch,
    lookup_previous_rows,
    key_bucket_sql,
    open_upsert_table,
)


def stream_store_upsert(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Upsert run results into the serving store as they arrive. An older run never overwrites a newer one."""
    outputs = Outputs(spark, output)
    store = open_serving_store(outputs, source)

    def process_batch(batch: Staged, _batch_id: int) -> None:
        # An entry is applied only if its run is newer than the stored one, so replaying a batch is idempotent.
        store.upsert(stage(serving.newest_entries(batch.frame)), remember=False)
        store.tidy()

    run_foreach_batch(
        read_stream(spark, source, "recommend_batches", batch_files),
        outputs,
        "recommend_store",
        process_batch,
    )
    return store.read()


def stream_goods_matches(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    params: Params = DEFAULTS,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Upsert each item's most similar channel items into `live_matches` as its titles arrive.

    A new title supplements an item's previous titles, so its matches are merged with the stored list.
    """
    outputs = Outputs(spark, output)
    schema = "gid string, ids array<string>, scores array<double>"
    table = open_upsert_table(
        outputs, "live_matches", schema, "gid", part=key_bucket_sql("gid")
    )
    matcher = load_matcher(spark, source)

    def process_batch(batch: Staged, batch_id: int) -> None:
        match_lists = matcher.match(
            deduplicate_and_repartition_titles(batch.frame), params.list_size
        )
        if table.versions(batch_id):
            previous_lists = lookup_previous_rows(
                table, batch_id, batch, "gid"
            ).withColumnRenamed("gid", "owner")
            match_lists = merge_lists(
                match_lists.unionByName(previous_lists), params.list_size
            )
        table.append(match_lists.withColumnRenamed("owner", "gid"), batch_id)

    run_foreach_batch(
        select_titles(read_stream(spark, source, "goods_info", batch_files)),
        outputs,
        "live_matches",
        process_batch,
    )
    return explode_match_lists(table.read().withColumnRenamed("gid", "owner"))


def stream_content_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    params: Params = DEFAULTS,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Maintain each user's most similar channel items in `live_store`, based on the titles they click.

    A list holds the maximum scores over all seeds so far. The stored list is therefore the only per-user
    state, and duplicate clicks have no effect.
    """
    outputs = Outputs(spark, output)
    store = open_upsert_table(
        outputs,
        "live_store",
        "uid string, recommendations string",
        "uid",
        part=key_bucket_sql("uid"),
    )
    matches = stage_lists(
        load_matcher(spark, source).match(read_titles(spark, source), params.list_size)
    )

    def process_batch(batch: Staged, batch_id: int) -> None:
        user_items = stage(batch.frame.distinct())
        user_lists = top_matches_per_user(
            build_seeds(user_items, per_user=user_items.rows), matches, params.list_size
        )
        if store.versions(batch_id):
            previous_lists = serving.from_entries(
                lookup_previous_rows(store, batch_id, user_items, "uid")
            )
            user_lists = merge_lists(
                user_lists.unionByName(previous_lists), params.list_size
            )
        store.append(serving.to_entries(user_lists), batch_id)

    clicks = select_valid_clicks(
        validate_records(read_record_stream(spark, source, batch_files))
    ).select("uid", "gid")
    run_foreach_batch(clicks, outputs, "live_store", process_batch)
    return explode_user_lists(serving.from_entries(store.read()))
