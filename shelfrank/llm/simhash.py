"""SimHash near-duplicate detection using a meet-in-the-middle neighbour search.

Two fingerprints are within a given distance if and only if their Hamming balls of half that radius intersect.
Each distinct fingerprint therefore emits every variant in its ball, and equal variants are grouped together.

A ball of radius 2 has 2,081 variants, most of which share a prefix. Variants are shuffled by that prefix, called
the *cell*: one row represents all variants of a fingerprint in a cell, and the receiving task expands them.
Oversized cells, caused by a large corpus or skew from many near duplicates, are split on a longer prefix.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import run_starts
from shelfrank.llm.frames import annotate, document_key
from shelfrank.operators.graph import connected_components
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.staging import Staged, stage
from shelfrank.params import require_at_least
from shelfrank.session import Limit, compute_chunk_count, compute_task_count

_FINGERPRINT_BITS = 64
_BITS_PER_SPLIT = 8
# Hamming balls of radius 4 would have 679,121 variants each.
_MAX_HAMMING_DISTANCE = 6
_SHINGLES_PER_BATCH = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    # `bytes` methods only recognise ASCII letters and whitespace, as the fingerprint definition requires.
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, shift, None)
            for shift in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), dtype="<u8"
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def add_fingerprints(
    documents: DataFrame, shingle_words: int = 4, seed: int = 42
) -> DataFrame:
    """Add `fingerprint`, a bigint SimHash with the bits that are set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text shorter than `shingle_words` words forms
    a single shingle. A text that is null or has no words gets fingerprint 0.
    """
    require_at_least(1, shingle_words=shingle_words)

    def kernel(texts: pa.Array) -> list:
        return [
            [
                _fingerprint(text or b"", shingle_words, seed)
                for text in texts.to_pylist()
            ]
        ]

    return annotate(
        documents, F.col("text").cast("binary"), "fingerprint bigint", lambda: kernel
    )


def _flip_masks(bits: int, radius: int) -> list[int]:
    """Return all bitmasks of width `bits` with at most `radius` bits set."""
    return [
        sum(1 << bit for bit in positions)
        for n in range(radius + 1)
        for positions in combinations(range(bits), n)
    ]


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, n) for n in range(radius + 1))


def _select_by_spare_flips(expressions: list[str]) -> Column:
    """Select the SQL expression indexed by `spare`, the row's number of remaining bit flips."""
    return F.expr(f"array({', '.join(expressions)})[spare]")


def _split_into_cells(df: DataFrame, open_bits: int, radius: int) -> DataFrame:
    """Explode each row into the cells of its variants, extending the prefix to leave `open_bits` suffix bits."""
    masks = [
        f"array({', '.join(map(str, _flip_masks(_BITS_PER_SPLIT, flips)))})"
        for flips in range(radius + 1)
    ]
    next_prefix_bits = (
        f"(shiftrightunsigned(fingerprint, {open_bits}) & {(1 << _BITS_PER_SPLIT) - 1})"
    )
    return df.select(
        "*", F.explode(_select_by_spare_flips(masks)).alias("mask")
    ).selectExpr(
        f"shiftleft(cell, {_BITS_PER_SPLIT}) | ({next_prefix_bits} ^ mask) AS cell",
        f"tinyint({open_bits}) AS open_bits",
        "fingerprint",
        "tinyint(spare - bit_count(mask)) AS spare",
    )


def _cells(fingerprints: DataFrame, radius: int, max_cell_variants: int) -> DataFrame:
    """Cover every ball with (cell, open_bits, fingerprint, spare) rows, at most `max_cell_variants` variants per cell.

    A cell with no suffix bits is a single variant, so its fingerprint count is bounded by the Hamming ball size.
    """
    df = fingerprints.selectExpr("0L AS cell", "fingerprint", f"{radius} AS spare")
    finalised = []
    for open_bits in range(_FINGERPRINT_BITS - _BITS_PER_SPLIT, -1, -_BITS_PER_SPLIT):
        df = _split_into_cells(df, open_bits, radius)
        if not open_bits:
            break
        variant_count = _select_by_spare_flips(
            [f"{_hamming_ball_size(open_bits, flips)}L" for flips in range(radius + 1)]
        )
        cell_sizes = df.groupBy("cell").agg(F.sum(variant_count).alias("variants"))
        oversized_cells = stage(
            cell_sizes.filter(F.col("variants") > max_cell_variants).select("cell")
        )
        if not oversized_cells.rows:
            break
        finalised.append(join_dimension(df, oversized_cells, "cell", "left_anti"))
        df = join_dimension(df, oversized_cells, "cell", "left_semi")
    return reduce(DataFrame.unionByName, finalised, df)


def _group_batches_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by cell into one table per cell."""
    buffer, current_key = [], None
    for batch in batches:
        cells = batch["cell"].to_numpy()
        open_bits = batch["open_bits"].to_numpy()
        starts = np.union1d(run_starts(cells), run_starts(open_bits)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)], strict=True):
            if buffer and current_key != (cells[start], open_bits[start]):
                yield pa.Table.from_batches(buffer)
                buffer = []
            current_key = cells[start], open_bits[start]
            buffer.append(batch[start:stop])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _candidate_duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicate values, plus rare false positives from hash collisions.

    The hash and index are packed into one integer because a direct sort is many times faster than an argsort.
    """
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    keys = values * _HASH_MULTIPLIER
    keys &= ~index_mask
    keys |= np.arange(len(values), dtype=np.uint32)
    keys.sort()
    collisions = np.flatnonzero((keys[1:] ^ keys[:-1]) <= index_mask)
    return (keys[np.union1d(collisions, collisions + 1)] & index_mask).astype(np.int64)


def _find_colliding_pairs(
    fingerprints: np.ndarray,
    spare_flips: np.ndarray,
    masks: list[np.ndarray],
    open_bits: int,
) -> np.ndarray:
    """Return the distinct index pairs of `fingerprints` that share a variant.

    Fingerprints that share a variant are paired only with the one closest to that variant. If any two are within
    the distance threshold, both are also within it of that centre, so this star graph preserves connectivity.
    """
    suffixes = fingerprints & np.uint64((1 << open_bits) - 1)
    groups = [
        (np.flatnonzero(spare_flips == flips).astype(np.int32), ball)
        for flips, ball in enumerate(masks)
    ]
    variants = np.concatenate(
        [(suffixes[rows, None] ^ ball).ravel() for rows, ball in groups]
    )
    source_rows = np.concatenate([np.repeat(rows, len(ball)) for rows, ball in groups])
    candidates = _candidate_duplicate_indices(variants)
    candidates = candidates[np.argsort(variants[candidates])]
    variants = variants[candidates]
    source_rows = source_rows[candidates].astype(np.int64)
    starts = run_starts(variants)
    relative_distances = (
        np.bitwise_count(variants ^ suffixes[source_rows]).astype(np.int64)
        - spare_flips[source_rows]
    )
    centres = np.minimum.reduceat(
        relative_distances * len(fingerprints) + source_rows, starts
    ) % len(fingerprints)
    pairs = np.unique(
        np.repeat(centres, np.diff(starts, append=len(source_rows))) * len(fingerprints)
        + source_rows
    )
    return np.array(np.divmod(pairs, len(fingerprints)))


def _connected_components(edges: np.ndarray, count: int) -> np.ndarray:
    """Label each of `count` nodes with the smallest index in its connected component."""
    roots = np.arange(count)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
    return roots


def find_spanning_edges(fingerprints: Staged, max_distance: int) -> DataFrame:
    """Return edges (a, b) over distinct fingerprints with the same connectivity as all pairs within `max_distance`."""
    spark = fingerprints.frame.sparkSession
    radius = math.ceil(max_distance / 2)
    variants_per_task = Limit.BLOCK_CELLS.of(spark)

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = {}
        for cell in _group_batches_by_cell(batches):
            if len(cell) == 1:
                continue
            open_bits, cell_fingerprints = (
                cell["open_bits"][0].as_py(),
                cell["fingerprint"].to_numpy(),
            )
            if open_bits not in masks:
                masks[open_bits] = [
                    np.array(_flip_masks(open_bits, n), dtype=np.uint64)
                    for n in range(radius + 1)
                ]
            unsigned = cell_fingerprints.view(np.uint64)
            pairs = _find_colliding_pairs(
                unsigned, cell["spare"].to_numpy(), masks[open_bits], open_bits
            )
            verified = pairs[
                :,
                np.bitwise_count(unsigned[pairs[0]] ^ unsigned[pairs[1]])
                <= max_distance,
            ]
            roots = cell_fingerprints[
                _connected_components(verified, len(cell_fingerprints))
            ]
            if (is_non_root := roots != cell_fingerprints).any():
                yield pa.record_batch(
                    {"a": roots[is_non_root], "b": cell_fingerprints[is_non_root]}
                )

    num_partitions = compute_task_count(
        spark,
        compute_chunk_count(
            spark,
            fingerprints.rows * _hamming_ball_size(_FINGERPRINT_BITS, radius),
            variants_per_task,
        ),
    )
    cells = _cells(fingerprints.frame, radius, variants_per_task // 4)
    partitioned = cells.repartitionById(
        num_partitions, F.pmod(F.hash("cell"), F.lit(num_partitions))
    )
    edges = partitioned.sortWithinPartitions(
        "cell", "open_bits", "fingerprint"
    ).mapInArrow(emit_edges, "a bigint, b bigint")
    return edges.distinct()


def _assign_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return (key, fingerprint, keeper) per row, where `keeper` is the smallest key in its near-duplicate group."""
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"max_distance must lie between 0 and {_MAX_HAMMING_DISTANCE}, got {max_distance}"
        )
    keyed = documents.select(document_key().alias("key"), "text")
    fingerprints = stage(add_fingerprints(keyed, shingle_words).drop("text")).frame
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("first"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        find_spanning_edges(distinct, max_distance)
    ).selectExpr("node AS fingerprint", "group_id")
    grouped = stage(
        join_dimension(distinct.frame, components, "fingerprint", "left")
        .filter("group_id IS NOT NULL OR copies > 1")
        .selectExpr(
            "fingerprint", "first", "coalesce(group_id, fingerprint) AS group_id"
        )
    )
    representatives = grouped.frame.groupBy("group_id").agg(
        F.min("first").alias("keeper")
    )
    representative_lookup = join_dimension(
        grouped.frame, representatives, "group_id", most_bytes=grouped.bytes
    ).select("fingerprint", "keeper")
    joined = join_dimension(
        fingerprints, representative_lookup, "fingerprint", "left", grouped.bytes
    )
    return joined.select(
        "key", "fingerprint", F.coalesce("keeper", "key").alias("keeper")
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each (doc_id, text) row, dropping other columns.

    Fingerprints that differ in at most `max_distance` bits are connected, and `component_id` is the smallest id
    in the connected component. Texts with no words have fingerprint 0 and are matched like any other. Grouping
    depends only on the text, even with duplicate ids. A group whose ids are all null has a null `component_id`.
    """
    assignments = _assign_representatives(documents, shingle_words, max_distance)
    return assignments.selectExpr(
        "key.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate to one unchanged row per `find_near_duplicate_groups` group, keeping the smallest id.

    Null ids sort last. Ties on the smallest id are broken by a hash of the row content.
    """
    assignments = _assign_representatives(documents, shingle_words, max_distance)
    key_stats = assignments.groupBy("key").agg(
        F.expr("bool_or(key = keeper) AS stays"), F.count("*").alias("copies")
    )
    affected_keys = stage(
        key_stats.filter("NOT stays OR copies > 1").drop("copies"),
        repeated="count_if(stays)",
    )
    keyed = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    deduplicated = join_dimension(keyed, affected_keys, "key", "left_anti")
    if affected_keys.measures["repeated"]:
        ties = join_dimension(
            keyed,
            affected_keys.frame.filter("stays"),
            "key",
            "left_semi",
            affected_keys.bytes,
        )
        deduplicated = deduplicated.unionByName(
            ties.groupBy("key").agg(
                F.expr("min_by(row, xxhash64(to_json(row))) AS row")
            )
        )
    return deduplicated.select("row.*")
