"""Jobs for the key-value store that the site writes clicks to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import key_value
from shelfrank.operators.clicks import (
    select_valid_clicks,
    deduplicate_and_validate,
    filter_click_records,
    limit_clicks,
)
from shelfrank.operators.staging import stage
from shelfrank.plans.steps import quarantine_invalid_records, read_clicks, read_requests
from shelfrank.session import run_concurrently
from shelfrank.sources.encoded_text import read_lines, write_lines
from shelfrank.sources.published import Outputs
from shelfrank.sources.tables import Source, read_table

TRIAL_CLICK_CAP = 150_000

_QUANTILES_PER_MILLE = (100, 500, 900, 990, 999)
# The quantile sketch has a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 40_000
# HyperLogLog sketches with 2^13 registers have about 1% error at high cardinalities.
_SKETCH_BITS = 13


def click_ingest(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Ingest the raw dump into the validated `clicks` table, quarantining invalid records."""
    outputs = Outputs(spark, output)
    validated = stage(
        deduplicate_and_validate(read_table(spark, source, "click_store"))
    ).frame
    clicks, _ = run_concurrently(
        spark,
        lambda: outputs.table("clicks").replace(select_valid_clicks(validated)),
        lambda: quarantine_invalid_records(outputs, validated),
    )
    return clicks


def click_rejects(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Publish invalid click records with their rejection reasons, so that upstream producers can be fixed."""
    return quarantine_invalid_records(
        Outputs(spark, output),
        deduplicate_and_validate(read_table(spark, source, "click_store")),
    )


def click_scan_capped(
    spark: SparkSession, source: Source, *, click_cap: int = TRIAL_CLICK_CAP
) -> DataFrame:
    """Read the `click_cap` clicks with the smallest keys, for a deterministic trial run. A cap of 0 reads all."""
    clicks = stage(read_clicks(spark, source).drop("event_time"))
    return limit_clicks(clicks.frame, click_cap, clicks.rows)


def click_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct click keys in the store, regardless of their values."""
    return (
        filter_click_records(read_table(spark, source, "click_store"))
        .select("store_key")
        .distinct()
    )


def click_export_text(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    encoding: str = "gbk",
) -> DataFrame:
    """Export one "uid gid" line per click for other tools, then read the export back and count each line."""
    lines = read_clicks(spark, source).selectExpr("concat(uid, ' ', gid) AS line")
    export_dir = (
        Outputs(spark, output)
        .table("click_export")
        .publish(lambda path: write_lines(lines, path, encoding))
    )
    return (
        read_lines(spark, export_dir, encoding)
        .groupBy("line")
        .agg(F.expr("count(*) AS copies"))
    )


def store_get(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the keys of all logged `get` requests in the dump as one batch."""
    return key_value.lookup_values(
        read_requests(spark, source, "get", "store_key"),
        read_table(spark, source, "click_store"),
    )


def store_delete(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Publish the dump with the logged `del` requests applied, and count requested, deleted and remaining keys."""
    dump = read_table(spark, source, "click_store")
    keys = key_value.distinct_keys(read_requests(spark, source, "del", "store_key"))
    remaining = (
        Outputs(spark, output)
        .table("click_store")
        .replace(key_value.deduplicate_and_delete_keys(dump, keys))
    )
    deletion_flags = (
        key_value.find_existing_keys(dump, keys)
        .selectExpr("true AS gone")
        .union(remaining.selectExpr("false"))
    )
    return deletion_flags.selectExpr(
        f"{keys.rows}L AS requested",
        "count_if(gone) AS deleted",
        "count_if(NOT gone) AS remaining",
    )


def item_audience_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Count each item's clicks and estimate its distinct users with a mergeable HyperLogLog sketch."""
    distinct_users_sql = f"hll_sketch_estimate(hll_sketch_agg(uid, {_SKETCH_BITS}))"
    return (
        read_clicks(spark, source)
        .groupBy("gid")
        .agg(
            F.expr("count(*) AS clicks"),
            F.expr(f"greatest(1, least(count(*), {distinct_users_sql})) AS users"),
        )
    )


def user_activity_quantiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of clicks per user and per item, to help choose activity thresholds."""
    probabilities = tuple(per_mille / 1000 for per_mille in _QUANTILES_PER_MILLE)
    quantiles_sql = (
        f"percentile_approx(count, array{probabilities}, {_QUANTILE_ACCURACY})"
    )
    return (
        read_clicks(spark, source)
        .selectExpr("stack(2, 'user', uid, 'good', gid) AS (side, id)")
        .groupBy("side", "id")
        .count()
        .groupBy("side")
        .agg(F.expr("count(*) AS population"), F.expr(f"{quantiles_sql} AS quantiles"))
        .selectExpr(
            "*",
            f"inline(arrays_zip(array{_QUANTILES_PER_MILLE}, quantiles)) AS (per_mille, clicks)",
        )
        .select("side", "per_mille", "population", "clicks")
    )
