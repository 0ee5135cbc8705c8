"""NumPy and Arrow helpers shared by executor-side code."""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

# A hash table uses about 100 bytes per distinct value, so integers that may exceed this cardinality are sort-encoded.
_MAX_HASH_CARDINALITY = 1 << 18
# Sample every nth value to estimate the cardinality.
_SAMPLE_STRIDE = 16


def to_fixed_point(values: np.ndarray, decimals: int) -> np.ndarray:
    """Scale by `10**decimals` and round half away from zero. NumPy equivalent of `scalars.to_fixed_point`."""
    scaled = values * 10.0**decimals
    scaled += np.copysign(0.5, scaled)
    return np.trunc(scaled, out=scaled)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive ranges with the given lengths, from 0 to the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    range_offsets = offsets(lengths)
    return np.arange(range_offsets[-1]) + np.repeat(
        starts - range_offsets[:-1], lengths
    )


def parent_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent row index of each flattened value, given the length of each row."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.ones(len(keys), dtype=bool)
    np.not_equal(keys[1:], keys[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive `(start, stop)` slices that cost about `budget` each."""
    return pairwise([*run_starts(offsets(costs)[:-1] // budget).tolist(), len(costs)])


def slice_runs_by_budget(
    keys: np.ndarray, costs: np.ndarray, budget: int
) -> Iterator[slice]:
    """Like `slice_by_budget`, but never split a run of equal keys."""
    starts = run_starts(keys)
    run_offsets = np.append(starts, len(keys))
    return (
        slice(run_offsets[a], run_offsets[b])
        for a, b in slice_by_budget(np.add.reduceat(costs, starts), budget)
    )


def group_batches_by_turn(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group rows into `(turn, batches)` pairs. The input must be sorted by `turn`."""
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(
            [*run_starts(batch["turn"].to_numpy()).tolist(), len(batch)]
        )
    )
    return groupby(runs, lambda run: run["turn"][0].as_py())


def _encode_by_hashing(values: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    encoded = values.dictionary_encode().combine_chunks()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.full(len(order) + 1, -1, dtype=np.int32)
    ranks[order] = np.arange(len(order))
    return (
        encoded.dictionary.take(order),
        ranks[encoded.indices.fill_null(-1).to_numpy()],
    )


def _encode_by_sorting(values: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    non_null = np.concatenate([chunk.drop_null().to_numpy() for chunk in values.chunks])
    order = non_null.argsort()
    non_null = non_null[order]
    is_run_start = np.append(True, non_null[1:] != non_null[:-1])
    ranks = np.empty(len(order), dtype=np.int32)
    codes = np.zeros(len(values), dtype=np.int32)
    ranks[order] = is_run_start.cumsum(dtype=np.int32)
    codes[values.is_valid().to_numpy()] = ranks
    codes -= 1
    return pa.array(non_null[is_run_start]), codes


def _is_high_cardinality_integer(values: pa.ChunkedArray) -> bool:
    if len(values) <= _MAX_HASH_CARDINALITY or not pa.types.is_integer(values.type):
        return False
    sample = pa.chunked_array(
        [chunk[::_SAMPLE_STRIDE] for chunk in values.chunks if len(chunk)]
    )
    return pc.count_distinct(sample).as_py() * _SAMPLE_STRIDE > _MAX_HASH_CARDINALITY


def dictionary_encode_sorted(
    *columns: pa.ChunkedArray,
) -> tuple[pa.Array, list[np.ndarray]]:
    """Return a shared sorted dictionary of distinct values and each column's codes into it, with -1 for null."""
    values = pa.chunked_array(
        [chunk for column in columns for chunk in column.chunks], columns[0].type
    )
    uniques, codes = (
        _encode_by_sorting(values)
        if _is_high_cardinality_integer(values)
        else _encode_by_hashing(values)
    )
    return uniques, np.split(codes, np.cumsum([len(c) for c in columns])[:-1])


def flatten_values(column: ArrowColumn) -> np.ndarray:
    """Flatten an array column into a NumPy array, in row order."""
    return pc.list_flatten(column).to_numpy()


def list_lengths(column: ArrowColumn) -> np.ndarray:
    """Return the length of each row of an array column, or 0 for null."""
    return pc.list_value_length(column).fill_null(0).to_numpy()


def apply_in_slices(
    func: Callable[..., pa.Array], budget: int, *columns: pa.Array
) -> pa.Array:
    """Apply the row-wise `func` to array columns in slices of about `budget` values and concatenate the results."""
    slices = list(slice_by_budget(sum(map(list_lengths, columns)), budget)) or [(0, 0)]
    return pa.concat_arrays(
        [func(*(column[start:stop] for column in columns)) for start, stop in slices]
    )


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a column of equal-length vectors to a float64 matrix."""
    values = flatten_values(column).astype(np.float64)
    return values.reshape(len(column), len(values) // max(1, len(column)))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Zero rows stay zero, so their cosine similarity with any vector is 0."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def to_list_column(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an array column from flat values and per-row lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def to_vector_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an array column."""
    return to_list_column(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
