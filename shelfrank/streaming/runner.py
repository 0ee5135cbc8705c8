"""Helpers for running streams over all available input, and the tables that micro-batches write to.

A micro-batch appends one change set to each table, versioned by its batch ID, and reads each table's
snapshot from before that ID. Replays after a restart are therefore idempotent: the batch sees the same
state again, and change sets that were already published are skipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfrank.operators.joins import join_dimension
from shelfrank.operators.staging import Staged, stage
from shelfrank.sources.published import Outputs, PublishedTable

# Input files per micro-batch, so that a large backlog is processed in checkpointed steps.
BATCH_FILES = 256
# Hash buckets per version of a table that is looked up by key. Existing tables depend on this value.
KEY_BUCKETS = 32


def run_available_now(writer: DataStreamWriter, outputs: Outputs, name: str) -> None:
    """Process all available input, resuming from the checkpoint `name`."""
    checkpoint = f"{outputs.folder}/checkpoints/{name}"
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream: DataFrame,
    outputs: Outputs,
    name: str,
    process_batch: Callable[[Staged, int], None],
    mode: str = "append",
) -> None:
    """Like `run_available_now`, but stage each micro-batch and, if non-empty, pass it and its ID to `process_batch`."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged = stage(batch_df)
        if staged.rows:
            process_batch(staged, batch_id)

    run_available_now(
        stream.writeStream.outputMode(mode).foreachBatch(handle_batch), outputs, name
    )


def key_bucket_sql(key: str) -> str:
    """Return the SQL partition expression (`part`) that hash-buckets a table for lookups by `key`."""
    return f"pmod(hash({key}), {KEY_BUCKETS})"


def read_affected_partitions(
    table: PublishedTable, batch_id: int, df: DataFrame
) -> DataFrame:
    """Read the table's snapshot from before `batch_id`, pruned to the partitions that the rows of `df` map to."""
    if not table.versions(batch_id):
        return table.read(batch_id)
    return table.read(
        batch_id,
        [partition for (partition,) in df.selectExpr(table.part).distinct().collect()],
    )


def lookup_previous_rows(
    table: PublishedTable, batch_id: int, batch: Staged, key: str
) -> DataFrame:
    """Return the table's rows from before `batch_id` for the keys present in the batch."""
    batch_keys = batch.frame.select(key).distinct()
    return join_dimension(
        read_affected_partitions(table, batch_id, batch.frame),
        batch_keys,
        key,
        "left_semi",
        batch.bytes,
    )


def open_upsert_table(
    outputs: Outputs, name: str, schema: str, *keys: str, part: str | None = None
) -> PublishedTable:
    """Open a table in which a new row replaces the existing row with the same keys."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        value_columns = ", ".join(df.drop("version", *keys).columns)
        return (
            df.groupBy(*keys)
            .agg(F.expr(f"max_by(struct({value_columns}), version) AS row"))
            .select(*keys, "row.*")
        )

    return outputs.table(name, schema, get_latest_records, part)


def summed_table(
    outputs: Outputs,
    name: str,
    schema: str,
    *keys: str,
    part: str | None = None,
    keep_zeros: bool = False,
) -> PublishedTable:
    """Open a table of counts in which appended rows are deltas, summed by key."""

    def sum_deltas(df: DataFrame) -> DataFrame:
        count_columns = df.drop("version", *keys).columns
        totals = df.groupBy(*keys).agg(
            *(F.sum(column).alias(column) for column in count_columns)
        )
        return (
            totals
            if keep_zeros
            else totals.filter(
                " OR ".join(f"{column} != 0" for column in count_columns)
            )
        )

    return outputs.table(name, schema, sum_deltas, part)
