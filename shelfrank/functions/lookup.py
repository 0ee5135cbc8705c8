"""Compact numeric lookup tables keyed by integer id. Size matters: each Python worker copies the broadcast.

A *lookup* maps `id` and each field name to parallel columns sorted by id. Where it saves memory, a column is encoded
as a pair of arrays. Ids are run-length encoded as the first id and row offset of each run of consecutive ids.
Fields are dictionary-encoded as their distinct values and each row's index into them.
"""

import numpy as np
import pyarrow as pa

from shelfrank.functions.arrays import run_starts

EncodedColumn = tuple[np.ndarray, np.ndarray]
Lookup = dict[str, np.ndarray | EncodedColumn]


def _run_length_encode(ids: np.ndarray) -> EncodedColumn:
    run_offsets = run_starts(ids - np.arange(len(ids)))
    return ids[run_offsets], run_offsets


def _dictionary_encode(values: np.ndarray) -> EncodedColumn:
    uniques, codes = np.unique(values, return_inverse=True)
    return uniques, codes.astype(np.min_scalar_type(len(uniques)))


def build_lookup(table: pa.Table) -> Lookup:
    """Build a lookup from a numeric table with one row per `id`. It is lossless and never larger than the table."""
    sorted_table, lookup = table.sort_by("id"), {}
    for name in sorted_table.column_names:
        values = sorted_table[name].to_numpy()
        encoded = (
            _run_length_encode(values) if name == "id" else _dictionary_encode(values)
        )
        lookup[name] = (
            encoded
            if sum(array.nbytes for array in encoded) < values.nbytes
            else values
        )
    return lookup


def _find_positions(
    id_column: np.ndarray | EncodedColumn, ids: np.ndarray
) -> np.ndarray:
    if not isinstance(id_column, tuple):
        return id_column.searchsorted(ids)
    first_ids, run_offsets = id_column
    return ids - (first_ids - run_offsets)[first_ids.searchsorted(ids, "right") - 1]


def lookup_values(lookup: Lookup, field: str, ids: np.ndarray) -> np.ndarray:
    """Return the value of `field` for each id. All ids must exist in the lookup."""
    column = lookup[field]
    positions = _find_positions(lookup["id"], ids)
    if not isinstance(column, tuple):
        return column[positions]
    uniques, codes = column
    return uniques[codes[positions]]
