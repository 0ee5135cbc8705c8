"""Parse raw key-value records into validated clicks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import json_text
from shelfrank.functions.scalars import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    double_literal,
    epoch_micros,
)
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.ranking import with_prefix_sum
from shelfrank.operators.staging import Staged, repartition_small_scan, stage
from shelfrank.params import Params, require_at_least, require_positive
from shelfrank.session import Limit

CLICK_PREFIX = "click:"

# SQL aggregate: the latest `event_time` in epoch seconds.
LATEST_SECOND_SQL = f"{epoch_micros('max(event_time)')} DIV {MICROS_PER_SECOND}"

# Expected number of sampled keys below the cutoff key for the click cap.
_CAP_SAMPLE_SIZE = 1000


def filter_click_records(dump: DataFrame) -> DataFrame:
    """Filter a key-value dump to the records whose key has the click prefix."""
    return dump.filter(f"startswith(store_key, '{CLICK_PREFIX}')")


def _validation_sql() -> str:
    """Return SQL that fully parses `store_value` into a single-element array of (uid, gid, reason)."""
    parsed_sql = json_text.parse_object(
        json_text.tag_strings("store_value", integers=True), "userkey", "gid"
    )
    uid_sql, gid_sql = (
        f"nullif({json_text.get_string_field('fields', name)}, '')"
        for name in ("userkey", "gid")
    )
    reason_sql = f"""CASE WHEN store_value IS NULL THEN 'no_value' WHEN fields IS NULL THEN 'not_object'
                      WHEN {uid_sql} IS NULL THEN 'bad_userkey' WHEN {gid_sql} IS NULL THEN 'bad_gid' END"""
    fields_sql = f"transform(array({parsed_sql}), parsed -> {json_text.get_parsed_object('parsed')})"
    return f"transform({fields_sql}, fields -> struct({uid_sql} AS uid, {gid_sql} AS gid, {reason_sql} AS reason))"


def validate_records(records: DataFrame) -> DataFrame:
    """Add `uid`, `gid` and `reason`, which names the first validation error or is null for a valid record.

    A valid value is a single well-formed JSON object whose `userkey` and `gid` are non-empty strings or
    integers. The raw value is kept only for invalid records. Streaming DataFrames are supported. The parser
    rejects values nested about 1,000 levels deep, so these are reported as `not_object`.
    """
    # Fast path: extract `uid"gid` from typical records. Only the rest go through the JSON parser.
    extract_sql = json_text.extract_flat_fields("store_value", "userkey", "gid")
    use_fast_path = """plain != store_value AND NOT startswith(plain, '"') AND NOT endswith(plain, '"')"""
    fast_path_sql = """array(struct(substring_index(plain, '"', 1) AS uid, substring_index(plain, '"', -1) AS gid,
                              NULL AS reason))"""
    return (
        records.selectExpr("*", f"{extract_sql} AS plain")
        # The generator blocks predicate pushdown, which would duplicate the parse expression.
        .selectExpr(
            "store_key",
            "event_time",
            "store_value",
            f"inline(IF({use_fast_path}, {fast_path_sql}, {_validation_sql()}))",
        ).withColumn("store_value", F.expr("nvl2(reason, store_value, NULL)"))
    )


def deduplicate_and_validate(dump: DataFrame) -> DataFrame:
    """Return one validated record per click key. Records with the same key are assumed to be exact duplicates.

    Values are parsed map-side, so only invalid ones are shuffled, unless the dump is so small that a
    single task would read all of it.
    """
    return validate_records(
        repartition_small_scan(filter_click_records(dump), "store_key")
    ).distinct()


def select_valid_clicks(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation as (store_key, uid, gid, score, event_time)."""
    return validated.filter("reason IS NULL").selectExpr(
        "store_key", "uid", "gid", "1D AS score", "event_time"
    )


def select_invalid_records(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation as (store_key, reason, store_value)."""
    return validated.filter("reason IS NOT NULL").selectExpr(
        "store_key", "reason", "store_value"
    )


def limit_clicks(clicks: DataFrame, cap: int, row_count: int) -> DataFrame:
    """Return the `cap` clicks with the smallest keys, for a reproducible trial run. A cap of 0 keeps all clicks.

    If `row_count` is much larger than `cap`, first use a sample to estimate a key slightly above the cutoff,
    so that only the clicks up to that key have to be sorted.
    """
    require_at_least(0, click_cap=cap)
    if cap == 0 or row_count <= cap:
        return clicks
    max_task_rows = Limit.TASK_ROWS.of(clicks.sparkSession)
    if row_count > max(4 * cap, max_task_rows):
        sample_modulus = max(1, cap // _CAP_SAMPLE_SIZE)
        sample = clicks.filter(
            f"pmod(xxhash64(store_key), {sample_modulus}) = 0"
        ).select("store_key")
        smallest_keys = sample.orderBy("store_key").limit(
            cap // sample_modulus * 5 // 4 + 1
        )
        candidates = stage(
            clicks.filter(
                F.col("store_key")
                <= F.lit(smallest_keys.agg(F.max("store_key")).first()[0])
            )
        )
        if candidates.rows >= cap:
            clicks = candidates.frame
    if cap <= max_task_rows:
        return clicks.orderBy("store_key").limit(cap)
    numbered = with_prefix_sum(
        clicks.selectExpr("*", "1 AS one"), "one", ["store_key"], "one"
    )
    return numbered.filter(f"total_before < {cap}").select(*clicks.columns)


def stage_timestamped_clicks(clicks: DataFrame, *extra_columns: str) -> Staged:
    """Stage (uid, gid, micros) and `extra_columns`, recording the maximum timestamp as the `latest` measure."""
    timestamped = clicks.selectExpr(
        "uid", "gid", f"{epoch_micros('event_time')} AS micros", *extra_columns
    )
    return stage(timestamped, latest="max(micros)")


def filter_eligible_users(clicks: Staged, params: Params) -> DataFrame:
    """Keep the clicks of users within the activity limits, which bounds the group size per user."""
    is_ineligible = f"count NOT BETWEEN {params.min_prefs} AND {params.max_prefs}"
    ineligible_users = (
        clicks.frame.groupBy("uid").count().filter(is_ineligible).drop("count")
    )
    return join_dimension(
        clicks.frame, ineligible_users, "uid", "left_anti", clicks.bytes
    )


def time_decay_sql(now_micros: int, half_life_days: float) -> str:
    """Return SQL for the exponentially decayed weight of a click at `micros`, as of `now_micros`."""
    require_positive(half_life_days=half_life_days)
    return f"pow(0.5D, ({now_micros}L - micros) / {double_literal(MICROS_PER_DAY)} / {double_literal(half_life_days)})"


def sessionize(clicks: DataFrame, gap_minutes: int) -> DataFrame:
    """Add a per-user `session` number. Inactivity longer than `gap_minutes` starts a new session."""
    require_at_least(0, gap_minutes=gap_minutes)
    window_sql = "OVER (PARTITION BY uid ORDER BY micros)"
    return (
        clicks.filter("micros IS NOT NULL")
        .selectExpr("*", f"micros - lag(micros) {window_sql} AS pause")
        .selectExpr(
            "*",
            f"count_if(pause > {gap_minutes * MICROS_PER_MINUTE}L) {window_sql} AS session",
        )
        .drop("pause")
    )
