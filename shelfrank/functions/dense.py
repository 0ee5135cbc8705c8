"""Executor-side dense matrix operations that score a batch of vectors against a bounded candidate set."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.functions.arrays import (
    flatten_values,
    to_list_column,
    list_lengths,
    to_matrix,
    offsets,
    dictionary_encode_sorted,
    concat_ranges,
    parent_row_indices,
    slice_by_budget,
    to_fixed_point,
    normalize_rows,
    to_vector_column,
)
from shelfrank.functions.sparse import Rule, select_top_entries
from shelfrank.params import COSINE_DECIMALS

# Target number of scores or vector elements held in memory per slice.
_SLICE_CELLS = 1 << 18


def _top_k_candidate_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Return column indices covering every row's top `k` scores, including ties. Prunes most of a wide matrix.

    For any split of a row into blocks, the k-th largest block maximum is a lower bound on its k-th largest score.
    """
    num_cols = scores.shape[1]
    if not len(scores) or num_cols < 4 * k * len(scores):
        return np.arange(num_cols)
    block_maxima = np.maximum.reduceat(
        scores, np.arange(4 * k) * num_cols // (4 * k), axis=1
    )
    thresholds = (
        np.partition(np.fmax(block_maxima, -np.inf), -k, axis=1)[:, -k]
        - 2 * 10.0**-COSINE_DECIMALS
    )
    return np.flatnonzero(~(scores < thresholds[:, None]).all(axis=0))


class Candidates:
    """Exact nearest-neighbor index over an Arrow table of (id, vector), stored in id order.

    Scores are cosine similarities if `unit` is set, otherwise dot products. An id with multiple vectors gets
    the maximum of their scores.
    """

    def __init__(self, table: pa.Table, unit: bool):
        self.unit = unit
        self.ids, (codes,) = dictionary_encode_sorted(table["id"])
        self.matrix = self._scaled(table["vector"])[codes.argsort(kind="stable")]
        self.counts = np.bincount(codes, minlength=len(self.ids))
        self.starts = offsets(self.counts)[:-1]

    def _scaled(self, vectors) -> np.ndarray:
        return normalize_rows(to_matrix(vectors)) if self.unit else to_matrix(vectors)

    def _scored(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield (owners, scores for every id) per slice of queries. Ids listed in `barred` score -inf.

        The score buffer is reused, so each slice overwrites the previous one. A query with a `floor` is skipped
        if none of its scores could reach or tie with that threshold.
        """
        multi_codes = np.flatnonzero(self.counts > 1)
        first_vectors = self.matrix[self.starts].T
        multi_vectors = self.matrix[
            concat_ranges(self.starts[multi_codes], self.counts[multi_codes])
        ].T
        multi_starts = offsets(self.counts[multi_codes])[:-1]
        slice_size = max(64, _SLICE_CELLS // max(self.matrix.shape))
        score_buffer = np.empty((slice_size, len(self.ids)))
        for batch in batches:
            rows = excluded_codes = np.empty(0, dtype=np.int64)
            if "barred" in batch.column_names:
                rows = parent_row_indices(list_lengths(batch["barred"]))
                excluded_codes = (
                    pc.index_in(batch["barred"].flatten(), self.ids)
                    .fill_null(-1)
                    .to_numpy()
                )
                rows = rows[excluded_codes >= 0]
                excluded_codes = excluded_codes[excluded_codes >= 0]
            for start in range(0, len(batch), slice_size):
                queries = self._scaled(batch["vector"].slice(start, slice_size))
                scores = np.matmul(
                    queries, first_vectors, out=score_buffer[: len(queries)]
                )
                scores[:, multi_codes] = np.maximum.reduceat(
                    queries @ multi_vectors, multi_starts, axis=1
                )
                excluded_slice = slice(*rows.searchsorted([start, start + slice_size]))
                scores[rows[excluded_slice] - start, excluded_codes[excluded_slice]] = (
                    -np.inf
                )
                owners = batch["owner"].slice(start, slice_size)
                if "floor" in batch.column_names:
                    thresholds = (
                        batch["floor"]
                        .slice(start, slice_size)
                        .to_numpy(zero_copy_only=False)
                    )
                    meets_threshold = ~(
                        scores.max(axis=1) < thresholds - 2 * 10.0**-COSINE_DECIMALS
                    )
                    owners = owners.filter(meets_threshold)
                    scores = scores[meets_threshold]
                if len(owners):
                    yield owners, scores

    def _top(self, owners: pa.Array, scores: np.ndarray, k: int) -> pa.RecordBatch:
        num_ids = len(self.ids)
        k = min(k, num_ids)
        columns = _top_k_candidate_columns(scores, k)
        scores = scores[:, columns] if len(columns) < num_ids else scores
        score_limit = 2**62 // num_ids
        # Pack each cell into one integer sort key: score descending, then id ascending.
        sort_keys = (
            to_fixed_point(scores, COSINE_DECIMALS)
            .clip(-score_limit, score_limit)
            .astype(np.int64)
        )
        sort_keys *= -num_ids
        sort_keys += np.arange(len(columns))
        sort_keys.partition(k - 1, axis=1)
        top_indices = np.sort(sort_keys[:, :k], axis=1) % num_ids
        scores = np.take_along_axis(scores, top_indices, axis=1)
        top_indices = columns[top_indices]
        is_valid = scores > -np.inf
        lengths = is_valid.sum(axis=1)
        ids = to_list_column(self.ids.take(top_indices[is_valid]), lengths)
        return pa.record_batch(
            {
                "owner": owners,
                "ids": ids,
                "scores": to_list_column(scores[is_valid], lengths),
            }
        )

    def nearest(
        self, batches: Iterable[pa.RecordBatch], k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top `k` ids per owner. The batches of (owner, vector[, barred]) must be sorted by owner."""
        pending = None
        for owners, scores in self._scored(batches):
            if self.unit:
                np.clip(scores, -1.0, 1.0, out=scores, where=scores > -np.inf)
            if pending and pending[0].equals(owners[:1]):
                np.maximum(scores[:1], pending[1], out=scores[:1])
            elif pending:
                yield self._top(*pending, k)
            same_as_next = pc.equal(owners[:-1], owners[1:]).to_numpy(
                zero_copy_only=False
            )
            for row in np.flatnonzero(same_as_next):
                np.maximum(scores[row], scores[row + 1], out=scores[row + 1])
            run_ends = np.flatnonzero(~same_as_next)
            pending = owners[-1:], scores[-1:].copy()
            yield self._top(
                owners.take(run_ends),
                scores[run_ends] if same_as_next.any() else scores[:-1],
                k,
            )
        if pending:
            yield self._top(*pending, k)

    def listed_scores(self, vectors: pa.Array, ids: pa.Array) -> pa.Array:
        """Score each row's vector against only the ids listed in that row. All listed ids must be in the index."""
        lengths = list_lengths(ids)
        rows = parent_row_indices(lengths)
        codes = pc.index_in(ids.flatten(), self.ids).to_numpy()
        queries = self._scaled(vectors)
        scores = np.empty(len(codes))
        single_vector_pairs = np.flatnonzero(self.counts[codes] == 1)
        for chunk in np.array_split(
            single_vector_pairs,
            1 + len(single_vector_pairs) * queries.shape[1] // _SLICE_CELLS,
        ):
            scores[chunk] = np.einsum(
                "ij,ij->i", queries[rows[chunk]], self.matrix[self.starts[codes[chunk]]]
            )
        for code in np.unique(np.delete(codes, single_vector_pairs)):
            id_vectors = self.matrix[self.starts[code] :][: self.counts[code]]
            pairs = np.flatnonzero(codes == code)
            for chunk in np.array_split(
                pairs, 1 + len(pairs) * len(id_vectors) // _SLICE_CELLS
            ):
                scores[chunk] = (queries[rows[chunk]] @ id_vectors.T).max(axis=1)
        return to_list_column(scores.clip(-1.0, 1.0) if self.unit else scores, lengths)


class PartitionedCandidates:
    """Inverted file (IVF) index over an Arrow table of (id, vector, home), where `home` is the candidate's cell.

    Each query searches only the cells listed in its `probes`.
    """

    def __init__(self, table: pa.Table, unit: bool):
        cell_ids = table["home"].to_numpy()
        self._cells = {
            cell: Candidates(table.filter(cell_ids == cell), unit)
            for cell in np.unique(cell_ids).tolist()
        }
        list_fields = {
            "ids": pa.list_(table["id"].type),
            "scores": pa.list_(pa.float64()),
        }
        self._lists = pa.schema({"owner": pa.int32()} | list_fields)

    def _best(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        rows = parent_row_indices(list_lengths(queries["probes"]))
        probes = flatten_values(queries["probes"])
        owners = queries["owner"].dictionary_encode("encode")
        encoded = queries.drop_columns(["owner", "probes"]).append_column(
            "owner", owners.indices
        )
        cells = (cell for cell in np.unique(probes).tolist() if cell in self._cells)
        batches = (
            batch
            for cell in cells
            for batch in self._cells[cell].nearest(
                [encoded.take(rows[probes == cell])], k
            )
        )
        hits = pa.Table.from_batches(batches, self._lists).sort_by("owner")
        lengths = np.bincount(
            hits["owner"].to_numpy(), list_lengths(hits["ids"]), len(owners.dictionary)
        ).astype(int)
        merged = (
            to_list_column(pc.list_flatten(hits[name]).combine_chunks(), lengths)
            for name in ("ids", "scores")
        )
        top_k = select_top_entries(*merged, Rule(limit=k, decimals=COSINE_DECIMALS))
        return pa.record_batch(
            [owners.dictionary, *top_k.flatten()], names=self._lists.names
        )

    def nearest(
        self, batches: Iterable[pa.RecordBatch], k: int
    ) -> Iterator[pa.RecordBatch]:
        """Like `Candidates.nearest`, but an owner whose vectors span multiple slices gets one result row per slice."""
        for batch in batches:
            for start, stop in slice_by_budget(
                k * list_lengths(batch["probes"]).astype(np.int64), _SLICE_CELLS
            ):
                yield self._best(batch[start:stop], k)


def mean_vectors(
    sentences: pa.Array, vocab: pa.Array, embeddings: np.ndarray
) -> pa.StructArray:
    """Return each sentence's word count, in-vocabulary word count and mean embedding.

    The mean divides by the total word count, so out-of-vocabulary words count as zero vectors.
    """
    word_counts = list_lengths(sentences)
    codes = pc.index_in(sentences.flatten(), vocab).fill_null(-1).to_numpy()
    rows = parent_row_indices(word_counts)[codes >= 0]
    codes = codes[codes >= 0]
    # Sum in vocabulary order so that the floating-point result does not depend on word order.
    codes = codes[np.lexsort((codes, rows))]
    known_counts = np.bincount(rows, minlength=len(word_counts))
    row_offsets = offsets(known_counts).tolist()
    sums = np.zeros((len(word_counts), embeddings.shape[1]))
    for row in np.flatnonzero(known_counts).tolist():
        np.add.reduce(
            embeddings[codes[row_offsets[row] : row_offsets[row + 1]]],
            dtype=np.float64,
            out=sums[row],
        )
    means = to_vector_column(
        np.divide(sums, np.maximum(word_counts, 1)[:, None], out=sums)
    )
    fields = [
        pa.array(word_counts, pa.int32()),
        pa.array(known_counts, pa.int32()),
        means,
    ]
    return pa.StructArray.from_arrays(fields, ["word_count", "known_count", "vector"])


def rowwise_similarity(left: pa.Array, right: pa.Array, unit: bool) -> pa.Array:
    """Return the row-wise cosine similarity of two vector columns, or their dot product if `unit` is false."""
    a, b = (
        normalize_rows(to_matrix(vectors)) if unit else to_matrix(vectors)
        for vectors in (left, right)
    )
    scores = np.einsum("ij,ij->i", a, b)
    return pa.array(scores.clip(-1.0, 1.0) if unit else scores)


def nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, penalty: np.ndarray | float, count: int
) -> np.ndarray:
    """For each point, return the indices of the `count` centroids with the highest dot product minus `penalty`."""
    top_indices = np.empty((len(points), count), dtype=np.int32)
    for start in range(0, len(points), 256):
        costs = penalty - points[start : start + 256] @ centroids.T
        top_indices[start : start + 256] = costs.argpartition(count - 1, axis=1)[
            :, :count
        ]
    return top_indices
