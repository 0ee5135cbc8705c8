"""Jobs that maintain the key-value store as a dedicated table with lookups and updates by key.

`store` is the table's location and defaults to `key_value_store` under `output`. If the table does not exist yet, it
is initialized from the input's `click_store` dump. The dump is never read again after that.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import key_value
from shelfrank.operators.clicks import filter_click_records, validate_records
from shelfrank.operators.staging import Staged, estimate_size_bytes, stage
from shelfrank.params import require_at_least
from shelfrank.plans.report import RunReport
from shelfrank.session import run_concurrently
from shelfrank.sources.keyed import KeyedTable
from shelfrank.sources.published import Outputs, PublishedTable
from shelfrank.sources.tables import SCHEMAS, Source, read_table

# The archive is partitioned by day, e.g. `part=20240301`.
_DAY_KEY_SQL = "year(event_time) * 10000 + month(event_time) * 100 + day(event_time)"


def _open_store(outputs: Outputs, source: Source, location: str) -> KeyedTable:
    location = location or f"{outputs.folder}/key_value_store"
    store = KeyedTable(outputs.spark, location, SCHEMAS["click_store"], "store_key")
    if not store.versions():
        dump = read_table(outputs.spark, source, "click_store")
        store.replace(
            key_value.deduplicate_and_delete_keys(
                dump, stage(dump.select("store_key").limit(0))
            ),
            estimate_size_bytes(dump),
        )
    return store


def store_replay_job(
    spark: SparkSession, source: Source, *, output: str | None = None, store: str = ""
) -> DataFrame:
    """Replay the logged `get` and `del` requests in order against the published store, and persist the deletes.

    Publishes the responses to `store_answers` and the deleted key count to `store_replay_report`. Deletes are applied
    after the responses are published, so a run that fails in between produces the same responses on retry.
    """
    outputs = Outputs(spark, output)
    report = RunReport()
    request_log = read_table(spark, source, "store_requests").filter(
        "request_kind IN ('get', 'del')"
    )
    requests = request_log.selectExpr(
        "request_id", "request_kind", "request_arg AS store_key"
    )
    store_table, requested_keys = run_concurrently(
        spark,
        lambda: _open_store(outputs, source, store),
        lambda: key_value.get_first_deletions(requests),
    )
    matched_records = stage(
        store_table.look_up(requested_keys).join(
            requested_keys.frame.hint("merge"), "store_key"
        )
    )
    responses = outputs.table("store_answers").replace(
        key_value.replay_requests(requests, matched_records)
    )
    tombstones = stage(
        matched_records.frame.filter("gone_at IS NOT NULL").selectExpr(
            "store_key", "true AS removed"
        )
    )
    store_table.change(tombstones)
    report.note(
        keys_asked=requested_keys.rows,
        keys_held=matched_records.rows,
        keys_removed=tombstones.rows,
    )
    report.publish(outputs.table("store_replay_report"))
    return responses


def _find_expired_clicks(store: KeyedTable, days_kept: int) -> Staged:
    """Stage the keys of valid clicks at least `days_kept` days older than the latest, collecting their `days`."""
    valid_clicks = validate_records(
        filter_click_records(store.read()).filter("event_time IS NOT NULL")
    ).filter("reason IS NULL")
    clicks = stage(
        valid_clicks.select("store_key", "event_time"),
        latest="max(unix_date(date(event_time)))",
    )
    expired = clicks.frame.filter(
        f"unix_date(date(event_time)) <= {clicks.measures['latest'] - days_kept}"
    )
    return stage(
        expired.selectExpr("store_key", f"{_DAY_KEY_SQL} AS day"),
        days="collect_set(day)",
    )


def click_archive_job(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    store: str = "",
    archive: str = "",
    days_kept: int = 14,
) -> DataFrame:
    """Move clicks older than the latest `days_kept` days from the store to an archive partitioned by day.

    `archive` defaults to `click_archive` under `output`. Clicks are archived before they are deleted, skipping any
    already archived, so a retry neither loses nor duplicates data. Invalid records, clicks without a timestamp and
    non-click keys stay in the store. Publishes the moved key count to `click_archive_report`, and returns the records
    of both the store and the archive.
    """
    require_at_least(1, days_kept=days_kept)
    outputs = Outputs(spark, output)
    report = RunReport()
    store_table = _open_store(outputs, source, store)
    archive_table = PublishedTable(
        spark,
        archive or f"{outputs.folder}/click_archive",
        SCHEMAS["click_store"],
        part=_DAY_KEY_SQL,
    )
    expired_keys = _find_expired_clicks(store_table, days_kept)
    if expired_keys.rows:
        archived_keys = archive_table.read(parts=expired_keys.measures["days"]).select(
            "store_key"
        )
        keys_to_archive = (
            stage(
                expired_keys.frame.join(
                    archived_keys.hint("merge"), "store_key", "left_anti"
                )
            )
            if archive_table.versions()
            else expired_keys
        )
        if keys_to_archive.rows:
            archive_table.append(store_table.look_up(keys_to_archive))
    report.note(keys_moved=store_table.remove(expired_keys))
    report.publish(outputs.table("click_archive_report"))
    all_records = (
        archive_table.read()
        .withColumn("place", F.lit("archive"))
        .union(store_table.read().withColumn("place", F.lit("store")))
    )
    return all_records.select("store_key", "place", "store_value", "event_time")
