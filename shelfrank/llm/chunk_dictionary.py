"""Phrase counting based on prefix-free parsing of the corpus (Boucher et al., 2019).

A window of `overlap` words is a trigger if its hash is divisible by a modulus. A chunk runs from the start of a text
segment, or from a trigger, to the end of the next trigger, so adjacent chunks share that window. The last chunk of a
segment is padded with `overlap` empty words. Chunk boundaries are content-defined, so a passage yields the same
chunks wherever it occurs, and the dictionary stores each distinct chunk once with its frequency.

Each phrase is assigned to the chunk in which it starts before the last `overlap` words. Every occurrence of up to
`overlap + 1` words is therefore contained in its assigned chunk and counted once, weighted by the chunk's frequency.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import (
    to_list_column,
    list_lengths,
    offsets,
    concat_ranges,
    parent_row_indices,
    run_starts,
    slice_by_budget,
)
from shelfrank.functions.hashing import might_contain, mix64
from shelfrank.llm.frames import valid_utf8_text
from shelfrank.llm.language import UNDETERMINED
from shelfrank.operators.bloom import BloomFilter
from shelfrank.operators.staging import Staged, stage_as_table
from shelfrank.params import require_at_least

_SEGMENT_DELIMITERS = ".,;:!?\n\v\f\r"
# Lowercases A-Z and normalizes word delimiters to spaces and segment delimiters to line feeds.
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{_SEGMENT_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} ".encode() + b"\n" * len(_SEGMENT_DELIMITERS),
)
_BATCH_BYTES = 2 << 20


def _window_hashes(words: pa.DictionaryArray, width: int) -> np.ndarray:
    """Hash the window of `width` words starting at each word, padding windows that extend past the end."""
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    word_hashes = np.pad(vocab_hashes[words.indices.to_numpy()], (0, width))
    window_hashes = word_hashes[: len(words)]
    for shift in range(1, width):
        window_hashes = mix64(
            mix64(window_hashes) + word_hashes[shift : shift + len(words)]
        )
    return window_hashes


def _split_into_chunks(
    texts: list[bytes], overlap: int, modulus: int
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks of space-separated words and return them with each chunk's source text index."""
    segments = pc.split_pattern(
        pa.array([text.translate(_NORMALIZATION_TABLE) for text in texts], pa.binary()),
        "\n",
    )
    tokens = pc.split_pattern(segments.flatten(), " ")
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().filter(is_word)
    segment_ids = parent_row_indices(list_lengths(tokens))[is_word]

    is_start = _window_hashes(words.dictionary_encode(), overlap) % modulus == 0
    is_start &= np.append(segment_ids, [-1] * overlap)[overlap - 1 : -1] == segment_ids
    is_start[run_starts(segment_ids)] = True
    starts = np.flatnonzero(is_start)
    lengths = np.diff(starts, append=len(words)) + overlap
    word_indices = concat_ranges(starts, lengths)
    word_indices[
        word_indices
        >= segment_ids.searchsorted(segment_ids[starts], "right").repeat(lengths)
    ] = len(words)
    padded = pa.concat_arrays([words, pa.array([b""])]).take(word_indices)
    return (
        pc.binary_join(to_list_column(padded, lengths), b" "),
        parent_row_indices(list_lengths(segments))[segment_ids[starts]],
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches so that partial aggregation is effective."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= _BATCH_BYTES:
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)


def _count_candidate_phrases(
    chunks: pa.RecordBatch, overlap: int, size: int, bloom_filter: np.ndarray | None
) -> pa.Table:
    """Return (lang, phrase, count) for phrases of `size` words.

    If `bloom_filter` is given, a phrase's prefix and suffix of `size - 1` words must both pass it.
    """
    tokens = pc.split_pattern(chunks["chunk"], " ")
    words = tokens.flatten().dictionary_encode()
    langs = chunks["lang"].dictionary_encode()
    lengths = list_lengths(tokens)
    starts, rows = concat_ranges(
        offsets(lengths)[:-1], lengths - overlap
    ), parent_row_indices(lengths - overlap)
    is_candidate = pc.binary_length(tokens.flatten()).to_numpy()[starts + size - 1] > 0
    if bloom_filter is not None:
        maybe_frequent = might_contain(bloom_filter, _window_hashes(words, size - 1))
        is_candidate &= maybe_frequent[starts] & maybe_frequent[starts + 1]
    starts, rows, word_ids = (
        starts[is_candidate],
        rows[is_candidate],
        words.indices.to_numpy(),
    )
    keys = {"lang": langs.indices.take(rows)} | {
        f"word{offset}": word_ids[starts + offset] for offset in range(size)
    }
    occurrences = pa.table(keys | {"count": chunks["frequency"].take(rows)})
    sums = occurrences.group_by(list(keys), use_threads=False).aggregate(
        [("count", "sum")]
    )
    phrases = pc.binary_join_element_wise(
        *(words.dictionary.take(sums[f"word{n}"]) for n in range(size)), b" "
    )
    return pa.table(
        {
            "lang": langs.dictionary.take(sums["lang"]),
            "phrase": phrases,
            "count": sums["count_sum"],
        }
    )


def _build_bloom_filter(phrases: Staged, size: int) -> Broadcast:
    @F.arrow_udf("long")
    def hash_phrases(texts: pa.Array) -> pa.Array:
        window_hashes = _window_hashes(
            pc.split_pattern(texts, " ").flatten().dictionary_encode(), size
        )
        return pa.array(window_hashes[::size].astype(np.int64))

    hashes = phrases.frame.select(
        hash_phrases(F.col("phrase").cast("binary")).alias("hashed")
    )
    return BloomFilter.of(hashes, "hashed", phrases.rows).for_tasks()


@dataclass(frozen=True)
class ChunkDictionary:
    """The distinct `chunks` of a corpus, materialized as (lang, chunk, frequency) rows."""

    chunks: DataFrame
    overlap: int

    @classmethod
    def of(
        cls, documents: DataFrame, overlap: int = 2, modulus: int = 16
    ) -> "ChunkDictionary":
        """Build the dictionary from (text, lang) rows.

        Long segments are split roughly every `modulus` words, which does not affect phrase counts.
        """
        require_at_least(1, overlap=overlap, modulus=modulus)

        def parse_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, stop in slice_by_budget(
                    pc.binary_length(batch["text"]).to_numpy(), _BATCH_BYTES
                ):
                    chunks, text_indices = _split_into_chunks(
                        batch["text"][start:stop].to_pylist(), overlap, modulus
                    )
                    yield pa.record_batch(
                        {
                            "lang": batch["lang"].take(start + text_indices),
                            "chunk": chunks,
                        }
                    )

        lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias(
            "lang"
        )
        texts = documents.filter("text IS NOT NULL").select(
            lang, valid_utf8_text().cast("binary").alias("text")
        )
        parsed = texts.mapInArrow(parse_partition, "lang string, chunk binary")
        return cls(
            stage_as_table(
                parsed.groupBy("lang", "chunk").agg(F.expr("count(*) AS frequency"))
            ).frame,
            overlap,
        )

    def _counts(self, size: int, bloom_filter: Broadcast | None) -> DataFrame:
        overlap = self.overlap

        def count_phrases(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunks in _coalesce_batches(batches):
                counts = _count_candidate_phrases(
                    chunks, overlap, size, bloom_filter and bloom_filter.value
                )
                yield from counts.to_batches()
                if size == 1:
                    totals = counts.group_by("lang", use_threads=False).aggregate(
                        [("count", "sum")]
                    )
                    empty_phrases = pa.array([b""] * len(totals), pa.binary())
                    yield from pa.table(
                        [totals["lang"], empty_phrases, totals["count_sum"]],
                        counts.schema,
                    ).to_batches()

        partial_counts = self.chunks.mapInArrow(
            count_phrases, "lang string, phrase binary, count bigint"
        )
        return partial_counts.groupBy("lang", F.expr("string(phrase) AS phrase")).agg(
            F.expr("sum(count) AS count")
        )

    def frequent_phrases(self, min_count: int) -> list[Staged]:
        """Return (lang, phrase, count) for phrases that occur at least `min_count` times.

        The result has one table per phrase length, from 1 to `overlap + 1` words. In the unigram table, the empty
        phrase holds the language's total word count, regardless of `min_count`. A phrase cannot be more frequent
        than its subphrases, so phrases with a known infrequent subphrase are pruned before the shuffle.
        """
        tables = [
            stage_as_table(
                self._counts(1, None).filter(f"count >= {min_count} OR phrase = ''")
            )
        ]
        for size in range(2, self.overlap + 2):
            counts = self._counts(size, _build_bloom_filter(tables[-1], size - 1))
            tables.append(stage_as_table(counts.filter(f"count >= {min_count}")))
        return tables
