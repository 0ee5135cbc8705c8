"""Maintenance jobs for the serving store.

Jobs that modify the store use the one published under `output`, initializing it from a copy of the
input's `recommend_store` on the first run. The input itself is never modified.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import serving
from shelfrank.operators.staging import stage
from shelfrank.plans.steps import open_serving_store, read_item_ids
from shelfrank.session import run_concurrently
from shelfrank.sources.published import Outputs
from shelfrank.sources.tables import Source, read_table


def recommend_store_upsert(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Upsert the pending results of several runs into the store as one batch, leaving other users unchanged.

    Returns the store's contents, with the `outcome` of the upsert for each user.
    """
    store, entries = run_concurrently(
        spark,
        lambda: open_serving_store(Outputs(spark, output), source),
        lambda: stage(
            serving.newest_entries(read_table(spark, source, "recommend_batches"))
        ),
    )
    previous_version = store.versions()[-1].number
    store.upsert(entries)
    outcome_sql = f"IF(version > {previous_version}, IF(previous IS NULL, 'inserted', 'replaced'), 'kept') AS outcome"
    return store.read(details=True).selectExpr(
        "uid", "recommendations", "run_id", outcome_sql
    )


def recommend_store_changes_job(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Upsert the pending runs in order, writing only each run's users, and return the store's history.

    Republishing a run is a no-op. The `undo` command rolls back the latest run.
    """
    batches = read_table(spark, source, "recommend_batches")
    store, run_ids = run_concurrently(
        spark,
        lambda: open_serving_store(Outputs(spark, output), source),
        lambda: sorted(
            run_id for (run_id,) in batches.select("run_id").distinct().collect()
        ),
    )
    for run_id in run_ids:
        store.upsert(stage(batches.filter(batches.run_id == run_id).distinct()))
    return store.run_history()


def recommend_store_flatten(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the stored JSON lists to one row per user and recommended item, skipping malformed entries."""
    return serving.stored_goods(read_table(spark, source, "recommend_store"))


def recommend_store_prune(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Remove items that are no longer in the channel from the stored lists, to avoid stale recommendations."""
    store = open_serving_store(Outputs(spark, output), source)
    pruned = serving.keep_goods(
        store.read(), read_item_ids(spark, source, "goods_channel")
    )
    store.replace(pruned, store.stored_bytes())
    return serving.stored_goods(store.read())
