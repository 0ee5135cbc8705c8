"""A published table with one row per key, supporting point lookups and upserts without a full scan or rewrite.

It consists of a *base* snapshot, written as described in `bucketed`, and change sets that hold only the rows upserted
or deleted since. Joins avoid shuffling the base by repartitioning the join keys to match its buckets.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.operators.joins import (
    join_dimension,
    key_pushdown_predicate,
    filter_by_keys,
)
from shelfrank.operators.staging import (
    Staged,
    estimate_size_bytes,
    stage,
    stage_in_folders,
)
from shelfrank.params import require_at_least
from shelfrank.session import Limit, compute_chunk_count, compute_task_count
from shelfrank.sources.bucketed import indexed_writer, read_bucketed, write_bucketed
from shelfrank.sources.files import folder_size_bytes, list_folder
from shelfrank.sources.published import (
    MAX_CHANGE_SETS,
    Outputs,
    PublishedTable,
    Version,
    find_compaction_start,
)

_MAX_BUCKETS = 100_000
# Spark estimates exabytes for a source without size statistics, such as a database.
_UNKNOWN_BYTES = 1 << 56
# Key-only rows are much smaller than the rows that `Limit.TASK_ROWS` is tuned for.
_KEYS_PER_TASK_ROW = 16


class KeyedTable:
    """A single-writer table at `location` whose string column `key` is unique and non-null.

    A change set row has the table's columns, a `removed` tombstone flag, its `version`, and any extra `details` columns
    that the writer records. A change set published with a *label* is retained in the table's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: str,
        details: str = "",
    ):
        self.spark, self.key = spark, key
        self._files = PublishedTable(spark, location)
        self._schema = StructType.fromDDL(schema)
        columns = filter(None, [schema, details, "removed boolean, version int"])
        self._change_schema = StructType.fromDDL(", ".join(columns))

    def versions(self) -> list[Version]:
        """Return the base and subsequent change sets, or an empty list before the first `replace`."""
        return self._files.versions()

    def note(self) -> dict:
        """Return the table metadata: its layout, history and any properties added by writers."""
        return self._files.note()

    def stored_bytes(self) -> int:
        """Return the total size in bytes of the table's active versions."""
        return sum(
            folder_size_bytes(self.spark, version.path) for version in self.versions()
        )

    def replace(
        self, rows: DataFrame, expected_bytes: int | None = None, **properties: object
    ) -> None:
        """Publish `rows` as the new base, deriving the bucket count from `expected_bytes` or Spark's size estimate."""
        size = estimate_size_bytes(rows) if expected_bytes is None else expected_bytes
        if size > _UNKNOWN_BYTES:
            rows = stage_in_folders(rows)
            size = estimate_size_bytes(rows)
        num_buckets = min(
            max(
                2,
                compute_chunk_count(
                    self.spark, size, Limit.BUCKET_BYTES.of(self.spark)
                ),
            ),
            _MAX_BUCKETS,
        )
        metadata = (
            self.note()
            | {
                "key": self.key,
                "schema": self._schema.toDDL(),
                "buckets": num_buckets,
                "changed": 0,
            }
            | properties
        )
        base_df = rows.select(self._schema.names)
        self._files.publish(
            lambda path: write_bucketed(base_df, path, self.key, num_buckets),
            note=lambda _: metadata,
        )

    def change(self, rows: Staged, label: object = None, **properties: object) -> None:
        """Atomically upsert or delete `rows` as one change set. Keys must be unique; empty input changes no data."""
        metadata = self.note() | properties
        metadata["changed"] += rows.rows
        number = self._files.next_number()
        versioned_df = rows.frame.selectExpr("*", f"{number} AS version").to(
            self._change_schema
        )

        def build_metadata(folder: str) -> dict:
            return (
                metadata
                if label is None
                else metadata
                | {"history": metadata.get("history", {}) | {folder: label}}
            )

        if rows.rows or "history" in properties:
            self._files.publish(
                indexed_writer(versioned_df, self.key).save,
                "changes",
                number,
                build_metadata,
            )

    def remove(self, keys: Staged) -> int:
        """Delete the given distinct `keys` and return the number of rows deleted."""
        tombstones = stage(self.look_up(keys).selectExpr(self.key, "true AS removed"))
        self.change(tombstones)
        return tombstones.rows

    def read(self, without: Staged | None = None, details: bool = False) -> DataFrame:
        """Read all rows except the keys in `without`. `details` adds the latest change's details, null for base rows."""
        base_df, change_paths, metadata = self._parts()
        changes_df = self._change_sets(change_paths)
        if without:
            base_df = self._meet(
                base_df, without.frame, without.rows, metadata, "left_anti"
            )
            changes_df = join_dimension(
                changes_df,
                without.frame.select(self.key),
                self.key,
                "left_anti",
                without.bytes,
            )
        merged_df = self._overlaid(base_df, changes_df, len(change_paths), metadata)
        return (
            merged_df.drop("removed")
            if details
            else merged_df.select(self._schema.names)
        )

    def look_up(self, keys: Staged) -> DataFrame:
        """Return the rows for the given distinct `keys`. Small lookups scan only the matching row groups."""
        base_df, change_paths, metadata = self._parts()
        changes_df = self._change_sets(change_paths)
        keys = replace(keys, frame=keys.frame.select(self.key))
        if predicate := key_pushdown_predicate(keys, self.key):
            base_df = base_df.filter(predicate)
            changes_df = changes_df.filter(predicate)
        else:
            base_df = self._meet(base_df, keys.frame, keys.rows, metadata, "left_semi")
            changes_df = (
                filter_by_keys(changes_df, keys, self.key)
                if change_paths
                else changes_df
            )
        return self._overlaid(base_df, changes_df, len(change_paths), metadata).select(
            self._schema.names
        )

    def history(self, folders: Sequence[str]) -> DataFrame:
        """Read the change sets in `folders`, as named in the `history` metadata."""
        return self._change_sets(
            [f"{self._files.location}/{folder}" for folder in folders]
        )

    def compact(self, keep_labels: int | None = None) -> None:
        """Rewrite the table as a single base, with a bucket count that fits its current size.

        With `keep_labels`, the history retains only that many of the latest labels, so that older files can expire.
        """
        require_at_least(0, keep_labels=keep_labels or 0)
        history = self.note().get("history", {})
        retained_labels = list(dict.fromkeys(reversed(history.values())))[:keep_labels]
        retained_history = {
            folder: label
            for folder, label in history.items()
            if label in retained_labels
        }
        self.replace(self.read(), self.stored_bytes(), history=retained_history)

    def tidy(self) -> None:
        """Compact change sets once too many accumulate. The base is rewritten only when they have reached its size."""
        versions = self.versions()
        if len(versions) <= MAX_CHANGE_SETS:
            return
        start = find_compaction_start(
            [folder_size_bytes(self.spark, version.path) for version in versions]
        )
        if not start:
            self.compact()
            return
        metadata = self.note()
        span = versions[-1].number - versions[start].number + versions[start].span
        compacted_df = self._latest(
            self._change_sets([version.path for version in versions[start:]])
        )
        self._files.publish(
            indexed_writer(compacted_df, self.key).save,
            f"changes{span}",
            versions[-1].number,
            lambda _: metadata,
        )

    def _parts(self) -> tuple[DataFrame, list[str], dict]:
        """Return the base, change set paths and metadata from one consistent snapshot."""
        if not (versions := self.versions()):
            raise FileNotFoundError(
                f"nothing has been published at {self._files.location}"
            )
        metadata, (base_path, *change_paths) = self._files.note(versions), (
            version.path for version in versions
        )
        if "key" not in metadata:
            raise ValueError(
                f"{self._files.location} holds a plain table, not a keyed one"
            )
        return (
            read_bucketed(
                self.spark, base_path, self._schema, self.key, metadata["buckets"]
            ),
            change_paths,
            metadata,
        )

    def _change_sets(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self._change_schema).parquet(*paths)

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        latest_row = F.expr(
            f"max_by(struct({', '.join(changes_df.columns)}), version) AS row"
        )
        return changes_df.groupBy(self.key).agg(latest_row).select("row.*")

    def _overlaid(
        self,
        base_df: DataFrame,
        changes_df: DataFrame,
        num_change_sets: int,
        metadata: dict,
    ) -> DataFrame:
        """Merge the change sets into the base rows, applying the latest upsert or delete for each key."""
        unchanged_df = (
            self._meet(base_df, changes_df, metadata["changed"], metadata, "left_anti")
            if num_change_sets
            else base_df
        )
        latest_df = self._latest(changes_df) if num_change_sets > 1 else changes_df
        return unchanged_df.unionByName(
            latest_df.filter("NOT removed"), allowMissingColumns=True
        )

    def _meet(
        self,
        base_df: DataFrame,
        keys_df: DataFrame,
        count: int,
        metadata: dict,
        how: str,
    ) -> DataFrame:
        """Bucket-join the base with at most `count` keys, or sort-merge join if there are too many keys per bucket."""
        keys_df = keys_df.select(self.key)
        max_keys_per_task = _KEYS_PER_TASK_ROW * Limit.TASK_ROWS.of(self.spark)
        if count > max_keys_per_task * metadata["buckets"]:
            num_tasks = compute_task_count(
                self.spark, compute_chunk_count(self.spark, count, max_keys_per_task)
            )
            keys_df = keys_df.repartition(num_tasks, self.key).hint("merge")
            return base_df.repartition(num_tasks, self.key).join(keys_df, self.key, how)
        return base_df.join(
            keys_df.repartition(metadata["buckets"], self.key).hint("shuffle_hash"),
            self.key,
            how,
        )


def _open_table(spark: SparkSession, location: str) -> KeyedTable | PublishedTable:
    table = PublishedTable(spark, location)
    metadata = table.note()
    return (
        KeyedTable(spark, location, metadata["schema"], metadata["key"])
        if "key" in metadata
        else table
    )


def read_published(spark: SparkSession, location: str) -> DataFrame:
    """Read any published table, keyed or not."""
    return _open_table(spark, location).read()


def list_keyed_tables(outputs: Outputs) -> list[KeyedTable]:
    """Return the keyed tables in an output folder."""
    tables = [
        _open_table(outputs.spark, f"{outputs.folder}/{name}")
        for name in list_folder(outputs.spark, outputs.folder)
    ]
    return [table for table in tables if isinstance(table, KeyedTable)]
