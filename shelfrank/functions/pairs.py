"""Task-level kernels for `operators.co_occurrence`, which documents the columns.

`Cells` holds sparse matrix entries as a dict of parallel arrays of 8-byte numbers. For the shuffle, each task
serializes its cells into binary chunks (the `parcel` column), each of which belongs to a single block.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfrank.functions.arrays import (
    flatten_values,
    to_list_column,
    list_lengths,
    offsets,
    dictionary_encode_sorted,
    concat_ranges,
    parent_row_indices,
    slice_runs_by_budget,
    run_starts,
)
from shelfrank.functions.lookup import Lookup, lookup_values
from shelfrank.functions.products import distinct_product_sums, get_list_spans
from shelfrank.functions.sparse import Rule, select_cell_indices

Cells = dict[str, np.ndarray]

PROFILE_FIELDS = ("audience", "norm", "bulk", "peak", "mass")

_INTEGER_FIELDS = ("owner", "other", "count")
_CELLS_PER_CHUNK = 1 << 13
# Target number of pairs generated at a time. A single large basket may have several times as many.
_PAIRS_PER_PART = 1 << 19
# Small blocks are batched up to the first threshold; a large block is partially reduced when it reaches the second.
_ENOUGH_CELLS, _MOST_CELLS = 1 << 18, 1 << 19
# Well above any floating-point error that could lower a bound or raise a cosine.
_TOLERANCE = 1e-6


def take_cells(cells: Cells, indices: np.ndarray) -> Cells:
    """Select cells by index array or boolean mask."""
    return {name: column[indices] for name, column in cells.items()}


def _concat_cells(*parts: Cells) -> Cells:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    labels, (codes,) = dictionary_encode_sorted(pa.chunked_array([ids]))
    return labels.to_numpy(), codes.astype(np.int64)


def _flatten_values(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False)


class BasketBatch:
    """A batch of baskets as flat item arrays. Item ids are encoded (`_goods`) in ascending order of audience size."""

    def __init__(self, rows: pa.RecordBatch, profiles: Lookup | None):
        self._rows = rows
        self._baskets = parent_row_indices(list_lengths(rows["ids"]))
        ids, first_indices, codes = np.unique(
            _flatten_values(rows["ids"]), return_index=True, return_inverse=True
        )
        if profiles is None or "audience" not in profiles:
            stats = {"id": ids} | {
                name: _flatten_values(rows[name])[first_indices]
                for name in PROFILE_FIELDS
                if name in rows.column_names
            }
        else:
            stats = {"id": ids} | {
                name: lookup_values(profiles, name, ids)
                for name in PROFILE_FIELDS
                if name in profiles
            }
        by_audience = stats["audience"].argsort(kind="stable")
        self.profiles = take_cells(stats, by_audience)
        self._goods = by_audience.argsort()[codes]
        self._takes = _flatten_values(rows["takes"])
        self._gives = _flatten_values(rows["gives"])
        self._scores = np.empty(0)
        self._spans = np.zeros((len(codes), 2), dtype=np.int64)
        if "several" in rows.column_names:
            self._scores = flatten_values(rows["several"].flatten())
            self._spans = get_list_spans(rows["several"].flatten())
        self._takers, self._givers, self._starts, self._counts = self._partners()

    def _partners(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the left items sorted by code, the right items, and the start and count of each left item's matches.

        Left items are those with a `takes` score, and right items are those with a `gives` score.
        """
        order = np.lexsort((self._goods, self._baskets))
        is_right = ~np.isnan(self._gives[order])
        left_indices = np.flatnonzero(~np.isnan(self._takes[order]))
        left_indices = left_indices[
            self._goods[order[left_indices]].argsort(kind="stable")
        ]
        right_offsets = offsets(is_right)
        starts = right_offsets[left_indices + 1]
        counts = (
            right_offsets[
                self._baskets.searchsorted(self._baskets[left_indices], "right")
            ]
            - starts
        )
        return order[left_indices], order[is_right], starts, counts

    def parts(self) -> Iterator[slice]:
        """Return slices for `sums` with a bounded number of pairs. An owner's pairs are never split across slices."""
        return slice_runs_by_budget(
            self._goods[self._takers], self._counts, _PAIRS_PER_PART
        )

    def _pairs(self, part: slice) -> tuple[np.ndarray, np.ndarray]:
        """Pair each left item in `part` with every right item in its basket that has a larger audience."""
        counts = self._counts[part]
        left = self._takers[part].repeat(counts)
        right = self._givers[concat_ranges(self._starts[part], counts)]
        if "apart" not in self._rows.column_names:
            return left, right
        is_apart = _flatten_values(self._rows["apart"])
        is_valid_pair = ~(is_apart[left] & is_apart[right])
        return left[is_valid_pair], right[is_valid_pair]

    def sums(self, part: slice = slice(None)) -> Cells:
        """Compute this batch's partial `total` and `count` per item pair, with the rarer item as `owner`."""
        left, right = self._pairs(part)
        products = self._takes[left] * self._gives[right]
        has_score_list = self._spans[:, 1] > 0
        list_pairs = np.flatnonzero(has_score_list[left] & has_score_list[right])
        products[list_pairs] = distinct_product_sums(
            self._scores, self._spans[left[list_pairs]], self._spans[right[list_pairs]]
        )
        keys = self._goods[left] * len(self._goods) + self._goods[right]
        order = keys.argsort(kind="stable")
        group_starts = run_starts(keys[order])
        owners, others = np.divmod(keys[order[group_starts]], len(self._goods))
        totals = np.add.reduceat(products[order], group_starts)
        counts = np.diff(group_starts, append=len(keys))
        return {"owner": owners, "other": others, "total": totals, "count": counts}

    def may_reach(self, sums: Cells, floor: float) -> np.ndarray:
        """Return a mask of the pairs in `sums` whose cosine similarity over all baskets can still reach `floor`."""
        a = sums["owner"]
        b = sums["other"]
        stats = self.profiles

        def bound_dot_product(
            l1_norms: np.ndarray, squared_norms: np.ndarray
        ) -> np.ndarray:
            peak_bound = np.minimum(
                l1_norms[a] * stats["peak"][b], l1_norms[b] * stats["peak"][a]
            )
            l2_norms = np.sqrt(squared_norms)
            return np.minimum(peak_bound, l2_norms[a] * l2_norms[b])

        abs_score_sums = np.bincount(
            parent_row_indices(self._spans[:, 1]),
            np.abs(self._scores),
            len(self._goods),
        )
        is_whole = self._rows["whole"].to_numpy(zero_copy_only=False)[self._baskets]
        magnitudes = np.where(
            is_whole,
            np.where(self._spans[:, 1] > 0, abs_score_sums, np.abs(self._gives)),
            0,
        )
        residual_l1 = stats["bulk"] * (1 + _TOLERANCE) - np.bincount(
            self._goods, magnitudes
        )
        residual_squared = stats["mass"] * (1 + _TOLERANCE) - np.bincount(
            self._goods, magnitudes**2
        )
        norm_bound = bound_dot_product(stats["bulk"], stats["mass"])
        prefix_bound = sums["total"].clip(min=0) + bound_dot_product(
            residual_l1, residual_squared
        )
        sqrt_norms = np.sqrt(stats["norm"])
        return ~(
            np.minimum(norm_bound, prefix_bound)
            < (floor - _TOLERANCE) * sqrt_norms[a] * sqrt_norms[b]
        )

    def named(self, sums: Cells, fields: Iterable[str]) -> Cells:
        """Return the requested `fields` of `sums`, with item codes decoded to ids."""
        a = sums["owner"]
        b = sums["other"]
        ids = self.profiles["id"]
        norms = self.profiles["norm"]
        decoded = sums | {
            "owner": ids[a],
            "other": ids[b],
            "owner_norm": norms[a],
            "other_norm": norms[b],
        }
        return {name: decoded[name] for name in fields}


def parcels(cells: Cells, blocks: np.ndarray) -> pa.RecordBatch:
    """Serialize cells into binary chunks, returned as (block, parcel) rows.

    A chunk has one byte plane for each byte of each field, like Parquet's byte stream split, which compresses far better
    than plain encoding. Most planes are all zero and are omitted; a bitmap header marks the ones that are present.
    """
    order = blocks.astype(np.min_scalar_type(blocks.max(initial=0))).argsort(
        kind="stable"
    )
    planes = np.empty((8 * len(cells), len(order)), dtype=np.uint8)
    for field_planes, column in zip(
        np.split(planes, len(cells)), cells.values(), strict=True
    ):
        field_planes[:] = column[order].view(np.uint8).reshape(-1, 8).T
    starts = np.union1d(
        run_starts(blocks[order]), np.arange(0, len(order), _CELLS_PER_CHUNK)
    )
    plane_masks = np.bitwise_or.reduceat(planes, starts, axis=1).T > 0
    plane_masks[:, 0] = True
    spans = zip(
        plane_masks,
        np.packbits(plane_masks, axis=1),
        pairwise([*starts.tolist(), len(order)]),
        strict=True,
    )
    chunks = [
        header.tobytes() + planes[mask, start:stop].tobytes()
        for mask, header, (start, stop) in spans
    ]
    return pa.record_batch(
        {
            "block": blocks[order[starts]].astype(np.int32),
            "parcel": pa.array(chunks, pa.binary()),
        }
    )


def count_chunk_cells(parcel: bytes, fields: int) -> int:
    """Return the number of cells in a serialized chunk with the given number of fields."""
    return (len(parcel) - fields) // int.from_bytes(parcel[:fields]).bit_count()


def _unpack_cells(chunks: list[bytes], fields: list[str]) -> Cells:
    chunk_offsets = offsets(
        np.array([count_chunk_cells(chunk, len(fields)) for chunk in chunks])
    )
    headers = np.frombuffer(
        b"".join(chunk[: len(fields)] for chunk in chunks), np.uint8
    )
    plane_masks = np.unpackbits(headers).reshape(len(chunks), -1) > 0
    planes = np.zeros((8 * len(fields), chunk_offsets[-1]), np.uint8)
    for chunk, mask, (start, stop) in zip(
        chunks, plane_masks, pairwise(chunk_offsets.tolist()), strict=True
    ):
        planes[mask, start:stop] = np.frombuffer(
            chunk, np.uint8, offset=len(fields)
        ).reshape(-1, stop - start)
    columns = zip(fields, np.split(planes, len(fields)), strict=True)
    return {
        name: data.T.copy()
        .view(np.int64 if name in _INTEGER_FIELDS else np.float64)
        .ravel()
        for name, data in columns
    }


def reduce_blocks(
    rows: Iterator[pa.RecordBatch], fields: list[str], reducer: Callable[[Cells], Cells]
) -> Iterator[Cells]:
    """Reduce whole blocks from chunks sorted by block. `reducer` must accept its own output as input."""
    partials = []
    chunks = []
    num_buffered = 0
    current_block = None
    for batch in rows:
        for block, chunk in zip(
            batch["block"].to_pylist(),
            (row.as_py() for row in batch["parcel"]),
            strict=True,
        ):
            if chunks and (
                num_buffered >= _MOST_CELLS
                if block == current_block
                else partials or num_buffered >= _ENOUGH_CELLS
            ):
                partials = [
                    reducer(_concat_cells(*partials, _unpack_cells(chunks, fields)))
                ]
                chunks = []
                num_buffered = 0
                if block != current_block:
                    yield partials.pop()
            chunks.append(chunk)
            num_buffered = num_buffered + count_chunk_cells(chunk, len(fields))
            current_block = block
    if chunks:
        yield reducer(_concat_cells(*partials, _unpack_cells(chunks, fields)))


def _sort_by_pair(cells: Cells) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort cells by (owner, other), and the start of each pair in that order."""
    keys = (
        _encode_ids(cells["owner"])[1] * len(cells["other"])
        + _encode_ids(cells["other"])[1]
    )
    order = keys.argsort(kind="stable")
    return order, run_starts(keys[order])


def summed(cells: Cells) -> Cells:
    """Aggregate to one cell per pair, summing `total` and `count` where present."""
    order, group_starts = _sort_by_pair(cells)
    sums = {
        name: np.add.reduceat(cells[name][order], group_starts)
        for name in ("total", "count")
        if name in cells
    }
    return take_cells(cells, order[group_starts]) | sums


def cosines(cells: Cells, profiles: Lookup | None) -> np.ndarray:
    """Compute `total / sqrt(owner_norm * other_norm)`, with norms from `profiles` if given, else from the cells."""

    def get_norms(side: str) -> np.ndarray:
        if profiles is None:
            return cells[f"{side}_norm"]
        return lookup_values(profiles, "norm", cells[side])

    return cells["total"] / np.sqrt(get_norms("owner") * get_norms("other"))


def _top_cell_indices(cells: Cells, profiles: Lookup | None, rule: Rule) -> np.ndarray:
    order = _sort_by_pair(cells)[0]
    return order[
        select_cell_indices(
            cells["owner"][order], cosines(cells, profiles)[order], rule
        )
    ]


def best(cells: Cells, profiles: Lookup | None, rule: Rule) -> Cells:
    """Return the cells that pass the pruning rule, grouped by owner."""
    return take_cells(cells, _top_cell_indices(cells, profiles, rule))


def _count_exceeds(ids: np.ndarray, limit: int) -> np.ndarray:
    _, codes = _encode_ids(ids)
    return (np.bincount(codes) > limit)[codes]


def symmetrize_cells(cells: Cells, profiles: Lookup | None, rule: Rule) -> Cells:
    """Emit each cell in both directions, pruning early for owners that exceed the limit within these cells alone."""
    swaps = {
        "owner": "other",
        "other": "owner",
        "owner_norm": "other_norm",
        "other_norm": "owner_norm",
    }

    def take_symmetric(indices: np.ndarray) -> Cells:
        return {
            name: np.append(cells[name], cells[swaps.get(name, name)])[indices]
            for name in cells
        }

    over_limit = _count_exceeds(np.append(cells["owner"], cells["other"]), rule.limit)
    selected = np.flatnonzero(over_limit)
    if len(selected):
        selected = selected[_top_cell_indices(take_symmetric(selected), profiles, rule)]
    return take_symmetric(np.append(np.flatnonzero(~over_limit), selected))


def cells_to_lists(cells: Cells, profiles: Lookup | None) -> pa.RecordBatch:
    """Collect cells into (owner, ids, scores) rows. The cells must already be grouped by owner."""
    group_starts = run_starts(cells["owner"])
    sizes = np.diff(group_starts, append=len(cells["owner"]))
    ids = to_list_column(cells["other"], sizes)
    scores = to_list_column(cosines(cells, profiles), sizes)
    return pa.record_batch(
        {"owner": cells["owner"][group_starts], "ids": ids, "scores": scores}
    )
