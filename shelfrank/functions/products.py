"""Sums of the distinct pairwise products of two sets of scores, in memory that does not grow with the product count."""

import numpy as np
import pyarrow as pa

from shelfrank.functions.arrays import (
    flatten_values,
    list_lengths,
    offsets,
    concat_ranges,
    parent_row_indices,
    slice_by_budget,
)

_PRODUCTS_PER_BATCH = 1 << 18


def _sum_small_spans(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    sizes = left[:, 1] * right[:, 1]
    pair_indices = parent_row_indices(sizes)
    i, j = np.divmod(concat_ranges(np.zeros_like(sizes), sizes), right[pair_indices, 1])
    products = values[left[pair_indices, 0] + i] * values[right[pair_indices, 0] + j]
    products = products[np.lexsort((products, pair_indices))]
    products[1:][
        (products[1:] == products[:-1]) & (pair_indices[1:] == pair_indices[:-1])
    ] = 0
    return np.bincount(pair_indices, products, len(sizes))


def _sum_large_span(left: np.ndarray, right: np.ndarray) -> float:
    """Sum distinct products by range-partitioning them by value until each range fits in a batch.

    Equal products always fall into the same range. Each left score maps to a slice of the right scores, ordered so
    that its products are ascending.
    """
    sorted_right = np.sort(right)
    mirrored_right = np.concatenate([sorted_right, sorted_right[::-1], [0.0]])

    def find_lower_bound(
        threshold: float, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        while (active := low < high).any():
            middle = (low + high) // 2
            below = active & (left * mirrored_right[middle] < threshold)
            low = np.where(below, middle + 1, low)
            high = np.where(below, high, middle)
        return low

    initial_starts = np.where(left < 0, len(right), 0)
    pending = [(initial_starts, initial_starts + len(right))]
    total = 0.0
    while pending:
        starts, stops = pending.pop()
        lengths = stops - starts
        if lengths.sum() <= _PRODUCTS_PER_BATCH:
            total += np.unique(
                left.repeat(lengths) * mirrored_right[concat_ranges(starts, lengths)]
            ).sum()
            continue
        medians = np.sort((left * mirrored_right[(starts + stops) // 2])[lengths > 0])
        total += (pivot := medians[len(medians) // 2])
        pending.append((starts, find_lower_bound(pivot, starts, stops)))
        if pivot < np.inf:
            pending.append(
                (find_lower_bound(np.nextafter(pivot, np.inf), starts, stops), stops)
            )
    return total


def distinct_product_sums(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Sum the distinct pairwise products for each pair of (start, count) spans of `values`."""
    sizes = left[:, 1] * right[:, 1]
    sums = np.empty(len(left))
    small_pairs = np.flatnonzero(sizes <= _PRODUCTS_PER_BATCH)
    for start, stop in slice_by_budget(sizes[small_pairs], _PRODUCTS_PER_BATCH):
        batch = small_pairs[start:stop]
        sums[batch] = _sum_small_spans(values, left[batch], right[batch])
    for pair in np.flatnonzero(sizes > _PRODUCTS_PER_BATCH):
        operands = (
            values[start : start + count] for start, count in (left[pair], right[pair])
        )
        sums[pair] = _sum_large_span(*sorted(operands, key=len))
    return sums


def get_list_spans(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return each row's (start, count) span in the flattened values."""
    return np.column_stack([offsets(list_lengths(lists))[:-1], list_lengths(lists)])


def product_sums_by_row(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Apply `distinct_product_sums` row-wise to two array columns."""
    combined = pa.concat_arrays([left, right])
    return distinct_product_sums(
        flatten_values(combined), *np.split(get_list_spans(combined), 2)
    )
