"""Task-level kernel that computes one block of a sparse matrix product.

See `operators.blending` for the columns. Within a block, owners and ids are dictionary-encoded
with order-preserving codes, and a cell's flat index is `owner * width + id`.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.functions.arrays import (
    flatten_values,
    apply_in_slices,
    to_list_column,
    list_lengths,
    offsets,
    dictionary_encode_sorted,
    concat_ranges,
    parent_row_indices,
    slice_runs_by_budget,
    run_starts,
    to_fixed_point,
)

# Owners are processed in slices of about this many cells, so that each slice fits in the CPU cache.
_SLICE_CELLS = 1 << 15


@dataclass(frozen=True)
class Rule:
    """Criteria for selecting each owner's cells.

    limit: number of top-scoring cells to keep, with ties broken by the smaller id.
    floor: minimum score, inclusive.
    decimals: precision at which scores are compared with each other and with the floor.
    ranked: whether to sort by descending score. Not needed for lists that only feed another product.
    """

    limit: int | None = None
    floor: float | None = None
    decimals: int = 9
    ranked: bool = True


def _run_lengths(keys: np.ndarray) -> np.ndarray:
    return np.diff(run_starts(keys), append=len(keys))


def select_cell_indices(
    owners: np.ndarray, scores: np.ndarray, rule: Rule
) -> np.ndarray:
    """Return the indices of the cells that pass the pruning rule. Cells must be sorted by (owner, id)."""
    if rule.floor is None:
        selected = np.flatnonzero(~np.isnan(scores))
    else:
        selected = np.flatnonzero(
            to_fixed_point(scores, rule.decimals) / 10.0**rule.decimals >= rule.floor
        )
    if not rule.limit:
        return selected

    # Only cells that reach an owner's k-th highest score, within rounding tolerance, need sorting.
    sizes = _run_lengths(owners[selected])
    candidate_scores = scores[selected]
    owner_offsets = offsets(sizes).tolist()
    cutoffs = np.full(len(sizes), -np.inf)
    for owner in np.flatnonzero(sizes > rule.limit).tolist():
        cutoffs[owner] = np.partition(
            candidate_scores[owner_offsets[owner] : owner_offsets[owner + 1]],
            -rule.limit,
        )[-rule.limit]
    selected = selected[
        candidate_scores >= np.repeat(cutoffs - 2 * 10.0**-rule.decimals, sizes)
    ]

    sizes = _run_lengths(owners[selected])
    needs_sort = np.repeat(rule.ranked | (sizes > rule.limit), sizes)
    unsorted = selected[needs_sort]
    selected[needs_sort] = unsorted[
        np.lexsort((-to_fixed_point(scores[unsorted], rule.decimals), owners[unsorted]))
    ]
    return selected[concat_ranges(offsets(sizes)[:-1], np.minimum(sizes, rule.limit))]


def _cells_to_lists(
    cells: dict, labels: dict[str, pa.Array], schema: pa.Schema
) -> pa.Table:
    """Collect a slice's selected cells into one row per owner, decoding codes with `labels`."""
    owners, *value_columns = (cells[name] for name in schema.names)
    columns = [labels["owner"].take(owners[run_starts(owners)])]
    sizes = _run_lengths(owners)
    for name, values in zip(schema.names[1:], value_columns, strict=True):
        columns.append(
            to_list_column(
                labels[name].take(values) if name in labels else values, sizes
            )
        )
    return pa.table(columns, names=schema.names).cast(schema)


class _Terms:
    """The terms of one block sorted by (owner, via), each with the offset and length of the list it references."""

    def __init__(self, terms: pa.Table, lists: pa.Table):
        flat_ids = pc.list_flatten(lists["ids"])
        null_ids = pa.chunked_array([pa.nulls(len(terms), flat_ids.type)])
        has_bonus = "bonus" in terms.column_names
        has_exclusions = "barred" in terms.column_names
        self.ids, (self.entries, bonus_codes, excluded_codes) = (
            dictionary_encode_sorted(
                flat_ids,
                terms["via"] if has_bonus else null_ids,
                terms["barred"] if has_exclusions else null_ids,
            )
        )
        self.scores = flatten_values(lists["scores"])
        self.owner_ids, (owners,) = dictionary_encode_sorted(terms["owner"])
        self.via_ids, (vias, list_keys) = dictionary_encode_sorted(
            terms["via"], lists["name"]
        )

        order = np.lexsort((vias, owners))
        self.owners = owners[order]
        self.vias = vias[order]
        self.own = bonus_codes[order]
        self.barred = excluded_codes[order]
        self.weights = terms["weight"].to_numpy()[order]
        list_index_by_via = np.full(len(self.via_ids), -1)
        list_index_by_via[list_keys] = np.arange(len(lists))
        list_indices = list_index_by_via[self.vias]
        sizes = list_lengths(lists["ids"])
        self.starts = offsets(sizes)[list_indices]
        self.lengths = np.where(
            (list_indices < 0) | np.isnan(self.weights), 0, sizes[list_indices]
        )
        self.bonuses = np.where(
            list_indices < 0,
            np.nan,
            terms["bonus"].to_numpy()[order] if has_bonus else np.nan,
        )

    def given(self, batch: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand a slice of terms into their (cells, amounts, vias) contributions, sorted by cell."""
        row_offsets = self.owners[batch].astype(np.int64) * len(self.ids)
        lengths = self.lengths[batch]
        entry_indices = concat_ranges(self.starts[batch], lengths)
        has_bonus = ~np.isnan(self.bonuses[batch])
        cells = np.append(
            row_offsets.repeat(lengths) + self.entries[entry_indices],
            (row_offsets + self.own[batch])[has_bonus],
        )
        amounts = np.append(
            self.weights[batch].repeat(lengths) * self.scores[entry_indices],
            self.bonuses[batch][has_bonus],
        )
        vias = np.append(self.vias[batch].repeat(lengths), self.vias[batch][has_bonus])

        order = cells.argsort(kind="stable")
        excluded_cells = (row_offsets + self.barred[batch])[self.barred[batch] >= 0]
        starts, stops = (
            cells.searchsorted(excluded_cells, side, order)
            for side in ("left", "right")
        )
        excluded_indices = concat_ranges(starts, stops - starts)
        order = np.delete(
            order, excluded_indices[order[excluded_indices] < len(entry_indices)]
        )
        return cells[order], amounts[order], vias[order]


def _top_contributors(
    cells: np.ndarray,
    amounts: np.ndarray,
    vias: np.ndarray,
    group_starts: np.ndarray,
    decimals: int,
) -> dict:
    """Return the contribution count, top contributor and top amount for each cell beginning at `group_starts`."""
    counts = cells.searchsorted(cells[group_starts], "right") - group_starts
    contributors = concat_ranges(group_starts, counts)
    rank_order = np.lexsort(
        (
            vias[contributors],
            -to_fixed_point(amounts[contributors], decimals),
            parent_row_indices(counts),
        )
    )
    top = contributors[rank_order[offsets(counts)[:-1]]]
    return {"counts": counts, "top_vias": vias[top], "top_amounts": amounts[top]}


def blend_block(
    terms: pa.Table, lists: pa.Table, aggregation: str, rule: Rule, schema: pa.Schema
) -> pa.Table:
    """Aggregate and prune the weighted lists referenced by each owner's terms in one block."""
    if not len(terms) or not len(lists):
        return schema.empty_table()
    block, results = _Terms(terms, lists), []
    labels = {"owner": block.owner_ids, "ids": block.ids, "top_vias": block.via_ids}
    for batch in slice_runs_by_budget(block.owners, block.lengths, _SLICE_CELLS):
        cells, amounts, vias = block.given(batch)
        group_starts = run_starts(cells)
        totals = (np.add if aggregation == "sum" else np.maximum).reduceat(
            amounts, group_starts
        )
        selected = select_cell_indices(
            cells[group_starts] // len(block.ids), totals, rule
        )
        owners, ids = np.divmod(cells[group_starts[selected]], len(block.ids))
        columns = {"owner": owners, "ids": ids, "scores": totals[selected]}
        if "top_vias" in schema.names:
            columns |= _top_contributors(
                cells, amounts, vias, group_starts[selected], rule.decimals
            )
        if len(selected):
            results.append(_cells_to_lists(columns, labels, schema))
    return pa.concat_tables(results) if results else schema.empty_table()


def select_top_entries(ids: pa.Array, scores: pa.Array, rule: Rule) -> pa.StructArray:
    """Deduplicate ids in each row of the parallel arrays, keeping the highest score, then apply the pruning rule."""
    return apply_in_slices(
        lambda *columns: _select_top_entries_in_slice(*columns, rule),
        2 * _SLICE_CELLS,
        ids,
        scores,
    )


def _select_top_entries_in_slice(
    ids: pa.Array, scores: pa.Array, rule: Rule
) -> pa.StructArray:
    labels, (codes,) = dictionary_encode_sorted(pa.chunked_array([ids.flatten()]))
    width = max(1, len(labels))
    cells = parent_row_indices(list_lengths(ids)) * width + codes
    by_cell = cells.argsort(kind="stable")
    group_starts = run_starts(cells[by_cell])
    max_scores = np.maximum.reduceat(flatten_values(scores)[by_cell], group_starts)
    rows, codes = np.divmod(cells[by_cell[group_starts]], width)
    selected = select_cell_indices(rows, max_scores, rule)
    sizes = np.bincount(rows[selected], minlength=len(ids))
    columns = [
        to_list_column(labels.take(codes[selected]), sizes),
        to_list_column(max_scores[selected], sizes),
    ]
    return pa.StructArray.from_arrays(columns, ["ids", "scores"])
