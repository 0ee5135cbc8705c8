"""Best-fit packing of documents into training sequences, without splitting those that fit (Ding et al., 2024).

Packing runs in bulk-synchronous rounds. Pieces are range-sorted by length to assign each a rank. Each round then
partitions the waiting pieces and the gaps (free space in open sequences) into size ranges, one task per range. A
task processes its pieces longest first and assigns each to the smallest gap that fits, breaking ties between
pieces by rank. In the next round, the remainder of a gap moves to the range of the longest waiting piece that it
can hold. Only the top range opens new sequences, so every round completes a range. Because each range is half the
size of the previous one, there are at most log2(capacity) + 1 rounds.

Consecutive ranks with the same length, and consecutive sequences with the same gap, are run-length encoded as one
*run*. Even a heavily skewed length is therefore a single row, and the rounds cost the same for any corpus.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.llm.frames import columns_except
from shelfrank.llm.token_ids import ID_BYTES, add_token_ids
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.staging import Staged, stage
from shelfrank.params import require_at_least

DEFAULT_CAPACITY = 1024
EOS_TOKEN_ID = 2

# A 'waiting' or 'placed' run is `count` pieces of length `size`, starting at rank `first`. A 'gap' run is
# `count` sequences with `size` free tokens, starting at sequence `first`. A placed run puts `each` pieces in
# every sequence, starting at sequence id `sequence` and token position `offset`.
_RUNS_SCHEMA = "kind string, size bigint, first bigint, count bigint, sequence bigint, each bigint, offset bigint"


def split_into_pieces(
    documents: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    eos_id: int = EOS_TOKEN_ID,
    tokenizer: str | None = None,
) -> DataFrame:
    """Return one row per document piece, replacing `text` with (piece, start, length, ids). Does not shuffle.

    Each text is tokenized with `add_token_ids` and `eos_id` is appended; a null or empty text yields only that id.
    Only documents over `capacity` tokens are split: the first piece holds the remainder and all others are full.
    """
    require_at_least(1, capacity=capacity)
    passthrough = F.struct(
        *columns_except(documents, ["text", "piece", "start", "length", "ids"])
    ).alias("row")
    ids_with_eos = F.concat("ids", F.lit(eos_id.to_bytes(ID_BYTES, "little"))).alias(
        "ids"
    )
    return (
        add_token_ids(documents.select(passthrough, "text"), tokenizer)
        .select(
            "row", ids_with_eos, F.expr(f"octet_length(ids) DIV {ID_BYTES} AS last")
        )
        .selectExpr("*", f"explode(sequence(0, int(last DIV {capacity}))) AS piece")
        .selectExpr("*", f"last % {capacity} + 1 + piece * {capacity}L AS stop")
        .selectExpr(
            "*",
            f"greatest(stop - {capacity}, 0) AS start",
            f"least(stop, {capacity}) AS length",
        )
        .selectExpr(
            "*",
            f"substring(ids, int({ID_BYTES} * start + 1), int({ID_BYTES} * length)) AS own",
        )
        .selectExpr("row.*", "piece", "start", "length", "own AS ids")
    )


def _match_runs_in_range(
    runs: list[dict], capacity: int, next_sequence_id: int | None
) -> Iterator[tuple]:
    """Match pieces to gaps in one size range. Unmatched pieces open sequences from `next_sequence_id`, if given."""
    gaps, waiting = (
        sorted(
            (run["size"], run["first"], run["count"])
            for run in runs
            if run["kind"] == kind
        )
        for kind in ("gap", "waiting")
    )
    for length, rank, count in reversed(waiting):
        while count:
            if (gap_index := bisect_left(gaps, (length,))) < len(gaps):
                gap_size, sequence_id, num_gaps = gaps.pop(gap_index)
            elif next_sequence_id is not None:
                gap_size = capacity
                sequence_id = next_sequence_id
                num_gaps = math.ceil(count / (capacity // length))
                next_sequence_id += num_gaps
            else:
                yield "waiting", length, rank, count
                break
            # A gap that receives a piece remains the best fit for the next one, until it becomes too small.
            per_gap = min(gap_size // length, count)
            num_filled = min(num_gaps, count // per_gap)
            yield "placed", length, rank, num_filled * per_gap, sequence_id, per_gap, capacity - gap_size
            rank = rank + num_filled * per_gap
            count = count - num_filled * per_gap
            insort(gaps, (gap_size - per_gap * length, sequence_id, num_filled))
            if num_filled < num_gaps:
                insort(
                    gaps, (gap_size, sequence_id + num_filled, num_gaps - num_filled)
                )
    yield from (("gap", *gap) for gap in gaps)


def _stage_runs(runs: DataFrame, capacity: int) -> Staged:
    """Stage runs, measuring `opened` (sequence count) and `borders` (minimum waiting length per range, descending)."""
    ranges = [
        (capacity >> (n + 1), capacity >> n) for n in range(capacity.bit_length())
    ]
    min_sizes = [
        f"min(IF(kind = 'waiting' AND size > {low} AND size <= {high}, size, NULL))"
        for low, high in ranges
    ]
    return stage(
        runs,
        borders=f"array_compact(array({', '.join(min_sizes)}))",
        opened="max(sequence + count DIV each)",
    )


def _run_matching_round(runs: Staged, capacity: int, num_sequences: int) -> DataFrame:
    """Return the runs after one matching round, dropping gaps that are too small for any waiting piece."""
    lower_bounds = runs.measures["borders"]
    schema = to_arrow_schema(StructType.fromDDL(_RUNS_SCHEMA))

    def match_range(key: tuple, table: pa.Table) -> pa.Table:
        new_runs = _match_runs_in_range(
            table.to_pylist(), capacity, None if key[0].as_py() else num_sequences
        )
        return pa.Table.from_pylist(
            [dict(zip(schema.names, run, strict=False)) for run in new_runs], schema
        )

    cases = " ".join(
        f"WHEN size >= {bound} THEN {range_id}"
        for range_id, bound in enumerate(lower_bounds)
    )
    active_runs = runs.frame.where(f"kind != 'placed' AND size >= {lower_bounds[-1]}")
    bucketed = active_runs.selectExpr("*", f"CASE {cases} END AS range")
    return (
        bucketed.repartitionById(len(lower_bounds), "range")
        .groupBy("range")
        .applyInArrow(match_range, _RUNS_SCHEMA)
    )


def _compute_placements(length_counts: DataFrame, capacity: int) -> DataFrame:
    """Return the placed runs for (length, count) rows. Ranks are zero-based within each length."""
    null_columns = (
        f"bigint(NULL) AS {name}" for name in ("sequence", "each", "offset")
    )
    waiting = length_counts.selectExpr(
        "'waiting' AS kind", "length AS size", "0L AS first", "count", *null_columns
    )
    rounds = [_stage_runs(waiting, capacity)]
    num_sequences = 0
    while rounds[-1].measures["borders"]:
        rounds.append(
            _stage_runs(
                _run_matching_round(rounds[-1], capacity, num_sequences), capacity
            )
        )
        num_sequences = max(num_sequences, rounds[-1].measures["opened"])
    return reduce(DataFrame.union, [runs.frame for runs in rounds[1:] or rounds]).where(
        "kind = 'placed'"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    order_by: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and its `offset` within that sequence.

    Sequences are filled contiguously from offset 0. Pieces of equal length are ranked by the `order_by` columns,
    nulls first, so the result is independent of partitioning and core count. Duplicate rows are packed like any
    others. Raises ValueError if any `length` is null or not between 1 and `capacity`.
    """
    require_at_least(1, capacity=capacity)
    passthrough = F.struct(*columns_except(pieces, ["sequence_id", "offset"])).alias(
        "row"
    )
    tiebreaker = F.struct(*order_by, F.monotonically_increasing_id()).alias("ties")
    invalid_count = f"count_if((length BETWEEN 1 AND {capacity}) IS NOT TRUE)"
    staged = stage(
        pieces.select(
            passthrough, F.col("length").cast("long").alias("length"), tiebreaker
        ),
        unfit=invalid_count,
    )
    if staged.measures["unfit"]:
        raise ValueError(
            f"{staged.measures['unfit']} pieces have no length from 1 to {capacity}"
        )

    sorted_pieces = staged.frame.orderBy(F.desc("length"), "ties")
    position_columns = (
        "spark_partition_id() AS part",
        "monotonically_increasing_id() AS id",
    )
    indexed = stage(sorted_pieces.selectExpr("row", "length", *position_columns))
    # The rows are sorted, so there is only one group per length, plus at most one more per partition.
    group_stats = indexed.frame.groupBy("length", "part").agg(
        F.expr("min(id) AS id"), F.expr("count(*) AS count")
    )
    rank_offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY part) - count - id AS shift"
    )
    rank_offsets = stage(
        group_stats.selectExpr("length", "part", "count", rank_offset_expr)
    )
    with_rank_offsets = join_dimension(indexed.frame, rank_offsets, ["length", "part"])
    ranked = with_rank_offsets.selectExpr("row", "length AS size", "id + shift AS rank")
    runs = _compute_placements(
        rank_offsets.frame.groupBy("length").agg(F.expr("sum(count) AS count")),
        capacity,
    )
    return (
        join_dimension(ranked, runs, "size")
        .where("rank >= first AND rank < first + count")
        .selectExpr("*", "rank - first AS place")
        .selectExpr(
            "row",
            "sequence + place DIV each AS number",
            "offset + place % each * size AS at",
        )
        .selectExpr("row.*", "number AS sequence_id", "at AS offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one unpadded row per sequence: (sequence_id, ids, n_tokens, doc_ids, offsets).

    `offsets` holds the start position of each piece in `doc_ids`, for masking attention between documents.
    """
    sorted_pieces = F.expr(
        "array_sort(collect_list(struct(offset, doc_id, ids))) AS parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces, F.expr("sum(length) AS n_tokens"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (whole, part) -> concat(whole, part)) AS ids",
            "n_tokens",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
