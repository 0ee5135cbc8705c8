"""Exact nearest-neighbour search by cosine similarity, or by dot product when `unit` is false.

*Queries* are rows of (owner, vector), optionally with `barred`, an array of ids to exclude from the owner's
results. *Candidates* are rows of (id, vector). Owners and ids may have several vectors, in which case the
highest-scoring pair is used. Each task emits only the top `k` per owner, never the full score matrix.
"""

import json
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, IntegerType

from shelfrank.functions.arrays import group_batches_by_turn
from shelfrank.functions.dense import (
    Candidates,
    PartitionedCandidates,
    rowwise_similarity,
)
from shelfrank.functions.memory import handing_back
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.ranking import lists_schema, tree_merge_lists
from shelfrank.operators.staging import Staged, collect_or_stage, stage
from shelfrank.params import require_at_least
from shelfrank.session import Limit, core_count, compute_task_count

# Size budget for an id and a typical vector of a few hundred dimensions.
VECTOR_ROW_BYTES = 4096

_FULL_TILES_PER_TASK = 4
_FEWEST_QUERIES_PER_TILE = 256
# A task keeps only a tile's candidates in memory and streams its queries, so it can take this many times more queries.
_TILE_HEIGHT = 8


def _plan_tile_grids(
    cell_sizes: Mapping[int, tuple[int, int]],
    tile_rows: int,
    width_factor: int,
    num_cores: int,
) -> tuple[list[dict], int, int]:
    """Return each cell's tile grid, the total number of tiles, and the number of tasks to run them in."""
    queries_per_core = math.ceil(
        sum(num_queries for num_queries, _ in cell_sizes.values()) / num_cores
    )
    queries_per_tile = min(
        _TILE_HEIGHT * tile_rows, max(_FEWEST_QUERIES_PER_TILE, queries_per_core)
    )
    grids, num_tiles, total_rows = [], 0, 0
    for cell in range(max(cell_sizes) + 1):
        num_queries, num_candidates = cell_sizes.get(cell, (0, 0))
        height = max(1, math.ceil(num_queries / queries_per_tile))
        width = max(1, math.ceil(num_candidates / (width_factor * tile_rows)))
        grids.append({"first": num_tiles, "height": height, "width": width})
        num_tiles += height * width
        total_rows += num_queries * width + num_candidates * height
    return (
        grids,
        num_tiles,
        min(
            num_tiles,
            max(num_cores, total_rows // (2 * tile_rows * _FULL_TILES_PER_TASK)),
        ),
    )


def search_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    cell_sizes: Mapping[int, tuple[int, int]],
    k: int,
    unit: bool,
    width_factor: int = 1,
) -> DataFrame:
    """Return ranked lists of the top `k` candidates in each query's `cell`, for when both sides are large.

    `cell_sizes` maps each cell to its query and candidate counts. Cells are split into tiles that bound both counts,
    and `width_factor` scales the candidate limit. Both DataFrames must come directly from staged results, whose
    fixed row order makes tile assignment deterministic. An owner without candidates gets an empty list.

    A query with `probes` is compared only with candidates whose `home` is among them. A query with a `floor` gets
    no results from tiles that cannot reach that minimum score.
    """
    require_at_least(1, k=k)
    spark = queries.sparkSession
    has_probes = "probes" in queries.columns
    grids, num_tiles, num_tasks = _plan_tile_grids(
        cell_sizes, Limit.TILE_ROWS.of(spark), width_factor, core_count(spark)
    )
    grid_sql = f"from_json('{json.dumps(grids)}', 'array<struct<first: int, height: int, width: int>>')[cell] AS grid"

    def assign_tiles(
        df: DataFrame, row_sql: str, column_sql: str, is_query: int
    ) -> DataFrame:
        return (
            df.selectExpr("*", grid_sql, "hash(monotonically_increasing_id()) AS lot")
            .selectExpr("*", f"{row_sql} AS y", f"{column_sql} AS x")
            .selectExpr(
                *df.drop("cell").columns,
                f"2L * (grid.first + y * grid.width + x) + {is_query} AS turn",
            )
        )

    schema = lists_schema(
        queries.schema["owner"].dataType, candidates.schema["id"].dataType
    ).add("part", IntegerType())
    arrow_schema = to_arrow_schema(schema)
    index_cls = PartitionedCandidates if has_probes else Candidates

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_by_tile = {}
        for group_key, tile_batches in group_batches_by_turn(batches):
            tile, is_query = divmod(group_key, 2)
            if not is_query:
                index_by_tile = {
                    tile: index_cls(pa.Table.from_batches(tile_batches), unit)
                }
                continue
            if tile in index_by_tile:
                results = (
                    lists.columns
                    for lists in index_by_tile.pop(tile).nearest(tile_batches, k)
                )
            else:
                unmatched_owners = (batch["owner"].unique() for batch in tile_batches)
                results = (
                    [owners, *[pa.array([[]] * len(owners))] * 2]
                    for owners in unmatched_owners
                )
            for columns in results:
                yield pa.record_batch(
                    [*columns, pa.repeat(tile, len(columns[0]))], schema.names
                ).cast(arrow_schema)

    # Spark takes quadratic time to convert a long run of null arrays to Arrow, so give candidates empty arrays instead.
    missing_arrays = [
        f.name
        for f in queries.schema
        if isinstance(f.dataType, ArrayType) and f.name not in candidates.columns
    ]
    padded_candidates = candidates.selectExpr(
        "*", *(f"array() AS {name}" for name in missing_arrays)
    )
    lists = (
        assign_tiles(
            queries,
            "pmod(lot, grid.height)",
            "explode(sequence(0, grid.width - 1))",
            is_query=1,
        )
        .unionByName(
            assign_tiles(
                padded_candidates,
                "explode(sequence(0, grid.height - 1))",
                "pmod(lot, grid.width)",
                is_query=0,
            ),
            True,
        )
        .repartitionById(
            compute_task_count(spark, num_tasks), F.expr("int(turn DIV 2)")
        )
        .sortWithinPartitions("turn", "owner")
        .mapInArrow(handing_back(search), schema)
    )
    one_list_per_owner = not has_probes and all(
        num_candidates for _, num_candidates in cell_sizes.values()
    )
    return tree_merge_lists(
        lists, num_tiles if one_list_per_owner else max(2, num_tiles), k
    )


def score_candidate_pairs(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Score (owner, vector, id) rows as single-entry lists, by the maximum cosine between the owner's and id's vectors.

    Each id is cogrouped with its queries in dedicated tiles, so either side may have any number of vectors.
    """
    tile_rows = Limit.TILE_ROWS.of(queries.sparkSession)
    distinct_queries = stage(queries.distinct()).frame
    tagged_ids = distinct_queries.selectExpr("id", "1 AS asks").union(
        candidates.selectExpr("id", "0")
    )
    grid_size_exprs = (
        f"int(ceil(sum(asks) / {tile_rows})) AS height",
        f"int(ceil(sum(1 - asks) / {tile_rows})) AS width",
    )
    grids = stage(
        tagged_ids.groupBy("id")
        .agg(*map(F.expr, grid_size_exprs))
        .where("height > 0 AND width > 0")
    )
    tiled_queries = join_dimension(distinct_queries, grids, "id").selectExpr(
        "owner",
        "vector",
        "id AS asked",
        "pmod(hash(owner, vector), height) AS y",
        "explode(sequence(0, width - 1)) AS x",
    )
    tiled_candidates = (
        join_dimension(candidates, grids, "id")
        .distinct()
        .selectExpr(
            "id AS id",
            "vector AS vector",
            "explode(sequence(0, height - 1)) AS y",
            "pmod(hash(vector), width) AS x",
        )
    )
    schema = lists_schema(
        queries.schema["owner"].dataType, candidates.schema["id"].dataType
    )
    arrow_schema = to_arrow_schema(schema)

    def score_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(candidate_table):
            return arrow_schema.empty_table()
        results = Candidates(candidate_table, unit=True).nearest(
            query_table.sort_by("owner").to_batches(), 1
        )
        return pa.Table.from_batches(results).combine_chunks().cast(arrow_schema)

    tile_scores = (
        tiled_queries.groupBy("asked", "y", "x")
        .cogroup(tiled_candidates.groupBy("id", "y", "x"))
        .applyInArrow(score_tile, schema)
    )
    return tile_scores.groupBy("owner", "ids").agg(
        F.expr("array(max(scores[0])) AS scores")
    )


@dataclass(frozen=True)
class TiledIndex:
    """Index for candidate sets of any size, which shuffles queries and candidates into tiles."""

    candidates: Staged
    unit: bool = True

    def nearest(self, queries: DataFrame | Staged, k: int) -> DataFrame:
        """Return ranked lists of each owner's top `k` ids."""
        staged_queries = queries if isinstance(queries, Staged) else stage(queries)
        inputs = (
            staged.frame.selectExpr("*", "0 AS cell")
            for staged in (staged_queries, self.candidates)
        )
        return search_tiles(
            *inputs, {0: (staged_queries.rows, self.candidates.rows)}, k, self.unit
        )

    def score_listed(self, queries: DataFrame) -> DataFrame:
        """Score only the ids listed in each (owner, vector, ids) row, returning (owner, ids, scores)."""
        unit = self.unit

        @F.arrow_udf("double")
        def score_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
            return rowwise_similarity(left, right, unit)

        pairs = queries.selectExpr("owner", "vector AS query", "explode(ids) AS id")
        return (
            join_dimension(pairs, self.candidates, "id")
            .select("owner", "id", score_pairs("query", "vector").alias("score"))
            .groupBy("owner", "id")
            .agg(F.expr("max(score) AS score"))
            .selectExpr("owner", "array(id) AS ids", "array(score) AS scores")
        )


@dataclass(frozen=True)
class BroadcastIndex:
    """Index that broadcasts a small candidate set to avoid shuffling the queries."""

    candidates: Broadcast
    id_type: DataType

    def nearest(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ranked lists of each owner's top `k` ids."""
        require_at_least(1, k=k)
        broadcast_candidates = self.candidates

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if len(broadcast_candidates.value):
                yield from Candidates(broadcast_candidates.value, unit=True).nearest(
                    batches, k
                )

        num_partitions = max(2, core_count(queries.sparkSession))
        schema = lists_schema(queries.schema["owner"].dataType, self.id_type)
        lists = queries.sortWithinPartitions("owner").mapInArrow(
            handing_back(search), schema
        )
        return tree_merge_lists(
            lists.selectExpr("*", f"spark_partition_id() % {num_partitions} AS part"),
            num_partitions,
            k,
        )

    def score_listed(self, queries: DataFrame) -> DataFrame:
        """Score only the ids listed in each (owner, vector, ids) row, returning (owner, ids, scores)."""
        broadcast_candidates = self.candidates

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            candidates = Candidates(broadcast_candidates.value, unit=True)
            for batch in batches:
                scores = candidates.listed_scores(batch["vector"], batch["ids"])
                yield batch.select(["owner", "ids"]).append_column("scores", scores)

        schema = lists_schema(queries.schema["owner"].dataType, self.id_type)
        return queries.select("owner", "vector", "ids").mapInArrow(
            score_batches, schema
        )


def build_index(candidates: DataFrame) -> BroadcastIndex | TiledIndex:
    """Build a cosine index: broadcast if the candidates pass the size check (the usual case), otherwise tiled."""
    materialized = collect_or_stage(candidates, VECTOR_ROW_BYTES)
    if isinstance(materialized, Staged):
        return TiledIndex(materialized)
    return BroadcastIndex(
        candidates.sparkSession.sparkContext.broadcast(materialized),
        candidates.schema["id"].dataType,
    )
