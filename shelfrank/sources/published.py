"""Versioned result tables with atomic commits, so readers never see a partial write.

Every write goes to a new version folder and is committed by adding a marker file. A failure at any
point therefore leaves the previous state readable, even on object storage, and a job may read the
table that it is replacing. Nothing is deleted: `superseded` lists the folders that can be expired.
"""

import json
import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank.sources.files import (
    ScratchFolder,
    folder_size_bytes,
    create_file,
    is_file,
    list_folder,
    read_file,
)

_MARKER, _NOTE = "_PUBLISHED", "_note.json"
_VERSION_NAME_PATTERN = re.compile(r"v(\d+)-(whole|changes)(\d*)-[0-9a-f]+")

# Number of change sets that may accumulate before they are compacted.
MAX_CHANGE_SETS = 8


class Version(NamedTuple):
    """A committed write. It covers `span` versions up to and including its own; a full snapshot covers them all."""

    number: int
    span: int
    path: str


def find_compaction_start(sizes: list[int]) -> int:
    """Return the index to compact from: the first version no larger than all later ones combined, else the second last."""
    return next(
        (n for n, size in enumerate(sizes) if size <= sum(sizes[n + 1 :])),
        len(sizes) - 2,
    )


class PublishedTable:
    """A versioned, single-writer table at `location`.

    `merge` combines the rows of several versions, each with its `version` number, into one set of rows. Without
    it, changes are simply appended. `part` is an integer SQL expression by which change sets are partitioned,
    so that a reader that needs only a few keys or days can prune the other partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str | None = None,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        part: str | None = None,
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.part = part
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._merge = merge

    def _attempts(self) -> list[Version]:
        matches = filter(
            None,
            map(
                _VERSION_NAME_PATTERN.fullmatch, list_folder(self.spark, self.location)
            ),
        )
        return sorted(
            Version(
                int(m[1]),
                int(m[1]) + 1 if m[2] == "whole" else int(m[3] or 1),
                f"{self.location}/{m[0]}",
            )
            for m in matches
        )

    def versions(self, before: int | None = None) -> list[Version]:
        """Return the active versions, oldest first. With `before`, return those active just before that version."""
        active_versions = []
        for version in reversed(self._attempts()):
            if (before is None or version.number < before) and is_file(
                self.spark, f"{version.path}/{_MARKER}"
            ):
                active_versions.append(version)
                before = version.number - version.span + 1
        return active_versions[::-1]

    def next_number(self) -> int:
        """Return the next version number not used by any write, committed or not."""
        return max((version.number for version in self._attempts()), default=-1) + 1

    def note(self, versions: list[Version] | None = None) -> dict:
        """Return the metadata of the last of `versions` (default: the active versions). It may be empty."""
        paths = [
            f"{version.path}/{_NOTE}" for version in (versions or self.versions())[-1:]
        ]
        return (
            json.loads(read_file(self.spark, *paths))
            if paths and is_file(self.spark, *paths)
            else {}
        )

    def superseded(self) -> list[str]:
        """Return the folders that are safe to expire: superseded by later versions and not in the `history` metadata."""
        active_versions = self.versions()
        retained_paths = {
            f"{self.location}/{folder}"
            for folder in self.note(active_versions).get("history", ())
        }
        stale_versions = (
            v
            for v in self._attempts()
            if active_versions and v < active_versions[-1] and v not in active_versions
        )
        return [v.path for v in stale_versions if v.path not in retained_paths]

    def publish(
        self,
        write: Callable[[str], None],
        kind: str = "whole",
        number: int | None = None,
        note: Callable[[str], dict] | None = None,
    ) -> str:
        """Call `write` on a new folder, commit it as the latest version, and return its path.

        `note` receives the folder name and returns the metadata to commit along with the files.
        """
        folder = f"v{self.next_number() if number is None else number:08d}-{kind}-{uuid.uuid4().hex[:8]}"
        path = f"{self.location}/{folder}"
        write(path)
        if note:
            create_file(
                self.spark, f"{path}/{_NOTE}", json.dumps(note(folder), indent=2)
            )
        create_file(self.spark, f"{path}/{_MARKER}")
        return path

    def publish_json(self, name: str, content: dict) -> None:
        """Publish a version consisting of one small JSON file."""
        self.publish(
            lambda path: create_file(
                self.spark, f"{path}/{name}", json.dumps(content, indent=2)
            )
        )

    def replace(self, frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Publish `frame` as a full snapshot and return a DataFrame that reads the written files."""
        self._schema = frame.schema
        return self._scan(self.publish(frame.write.partitionBy(*partition_by).parquet))

    def append(self, changes_df: DataFrame, number: int | None = None) -> None:
        """Append a change set. Does nothing if version `number` is already committed, so batch replays are idempotent."""
        versions = self.versions()
        if versions and number is not None and number <= versions[-1].number:
            return
        if len(versions) > MAX_CHANGE_SETS:
            self._fold(versions)
        self.publish(self._writer(changes_df), "changes", number)

    def read(
        self, before: int | None = None, parts: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to versions earlier than `before` and to the partitions in `parts`."""
        return self._content(self.versions(before), parts)

    def _writer(self, rows: DataFrame) -> Callable[[str], None]:
        if not self.part:
            return rows.write.parquet
        return (
            rows.selectExpr("*", f"{self.part} AS part")
            .hint("rebalance", "part")
            .write.partitionBy("part")
            .parquet
        )

    def _fold(self, versions: list[Version]) -> None:
        start = find_compaction_start(
            [folder_size_bytes(self.spark, version.path) for version in versions]
        )
        span = versions[-1].number - versions[start].number + versions[start].span
        self.publish(
            self._writer(self._content(versions[start:])),
            f"changes{span}",
            versions[-1].number,
        )

    def _content(
        self, versions: list[Version], parts: Sequence[int] | None = None
    ) -> DataFrame:
        if not versions:
            if self._schema is None:
                raise FileNotFoundError(
                    f"nothing has been published at {self.location}"
                )
            return self.spark.createDataFrame([], self._schema).limit(0)
        if len(versions) == 1:
            return self._scan(versions[0].path, parts)
        versioned_dfs = [
            self._scan(v.path, parts).selectExpr("*", f"{v.number} AS version")
            for v in versions
        ]
        union_df = reduce(DataFrame.unionByName, versioned_dfs)
        return (self._merge(union_df) if self._merge else union_df).drop("version")

    def _scan(self, path: str, parts: Sequence[int] | None = None) -> DataFrame:
        if self._schema is None:
            return self.spark.read.parquet(path)
        df = self.spark.read.schema(self._schema).parquet(path)
        if parts is not None and "part" in df.columns:
            df = df.filter(df.part.isin(*parts))
        return df.selectExpr(*self._schema.names)


class Outputs:
    """A job's output folder. Defaults to a new scratch folder under the shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else ScratchFolder(spark, "output").path
        )

    def table(
        self, name: str, schema: str | None = None, merge=None, part: str | None = None
    ) -> PublishedTable:
        """Return the published table with the given name."""
        return PublishedTable(self.spark, f"{self.folder}/{name}", schema, merge, part)

    def superseded(self) -> list[str]:
        """Return the superseded version paths of all tables in the folder."""
        tables = [
            self.table(name) for name in sorted(list_folder(self.spark, self.folder))
        ]
        return [path for table in tables for path in table.superseded()]
