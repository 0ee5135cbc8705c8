"""Group misspellings under their canonical form using reduced-alphabet neighbourhood generation (Boytsov, 2011).

A ten-letter word has about 1,900 neighbours at edit distance 1, but only about 160 once its letters are hashed to
eight symbols. These are all generated as rolling hashes and joined with the vocabulary, reduced in the same way.
Words that are one edit apart always share a join key, and candidate pairs are verified on their original letters.

Two optimisations keep the join small. A Bloom filter of the reduced vocabulary drops most neighbours before the
shuffle. The join key also includes the original letters outside the short segment containing the edit, so words
with the same key differ in at most a few letters, no matter how many share their reduced form.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.hashing import might_contain, mix64
from shelfrank.functions.words import ascii_lower
from shelfrank.llm.frames import code_points, columns_except
from shelfrank.operators.bloom import BloomFilter
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.staging import Staged, stage, stage_as_table
from shelfrank.params import require_at_least
from shelfrank.session import Limit, compute_chunk_count, compute_task_count

_LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
_SEGMENT_LETTERS, _MOST_SEGMENTS = 4, 8
# The bases must be odd to be invertible modulo 2^64.
_SYMBOL_BASE = 0x9E3779B97F4A7C15
_LETTER_BASE = 0xD1342543DE82EF95
# (letters removed, symbols added) for a substitution, a deletion and an insertion.
_EDITS = ((1, 1), (1, 0), (0, 1))
_LETTERS_PER_BATCH = 1 << 12


class _PolynomialHashes:
    """Polynomial prefix hashes of equal-length words, used to hash any edited word in constant time."""

    def __init__(self, words: np.ndarray, base: int):
        self._base = base
        self.powers = np.cumprod(np.full(words.shape[1] + 1, base, dtype=np.uint64))
        self._prefixes = np.pad(
            np.cumsum(words * self.powers[:-1], axis=1), ((0, 0), (1, 0))
        )

    def without(self, starts: np.ndarray, stops: np.ndarray, shift: int) -> np.ndarray:
        """Return a (word, range) matrix of hashes, with the range zeroed and the suffix moved by `shift` positions."""
        suffixes = self._prefixes[:, -1:] - self._prefixes[:, stops]
        return self._prefixes[:, starts] + suffixes * np.uint64(
            pow(self._base, shift, 1 << 64)
        )


class _WordMatrix:
    """Generates build-side and probe-side join keys from a code point matrix of equal-length words."""

    def __init__(self, char_codes: np.ndarray, symbols: int):
        letters = char_codes.astype(np.uint64) + 1
        self._length = char_codes.shape[1]
        self._symbols = np.arange(1, symbols + 1, dtype=np.uint64)
        self._real = _PolynomialHashes(letters, _LETTER_BASE)
        self._reduced = _PolynomialHashes(letters % symbols + 1, _SYMBOL_BASE)

    @staticmethod
    def _segment(length: int) -> int:
        return max(_SEGMENT_LETTERS, -(-length // _MOST_SEGMENTS))

    def _anchors(self, positions: np.ndarray, shift: int) -> np.ndarray:
        """Hash the original letters outside each position's segment, for an edit that changes the length by `shift`."""
        length = self._length + shift
        segment_length = self._segment(length)
        starts = (
            positions.clip(max=max(length - 1, 0)) // segment_length * segment_length
        )
        return self._real.without(
            starts, (starts + segment_length).clip(max=length) - shift, shift
        )

    def own_keys(self) -> np.ndarray:
        """Return one join key per word and segment."""
        positions = np.arange(0, self._length, self._segment(self._length))
        return mix64(
            self._reduced.without(positions, positions, 0) + self._anchors(positions, 0)
        )

    def neighbour_keys(self) -> np.ndarray:
        """Return one join key per reduced word and edit. Self-substitutions count because letters share symbols."""
        keys = []
        for removed, added in _EDITS:
            positions, shift = np.arange(self._length - removed + 1), added - removed
            context_hash = self._reduced.without(
                positions, positions + removed, shift
            ) + self._anchors(positions, shift)
            keys += (
                [
                    context_hash + symbol * self._reduced.powers[positions]
                    for symbol in self._symbols
                ]
                if added
                else [context_hash]
            )
        return mix64(np.hstack(keys))


def _explode_join_keys(
    vocabulary: DataFrame, key_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Emit each row once per join `key`. `key_fn` maps equal-length words to a key matrix and a selection mask."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.utf8_length(batch["word"]).to_numpy()
            for length in np.unique(lengths).tolist():
                length_group = batch.filter(lengths == length)
                chunk_size = max(1, _LETTERS_PER_BATCH // length)
                char_codes = code_points(
                    "".join(length_group["word"].to_pylist())
                ).reshape(-1, length)
                for start in range(0, len(length_group), chunk_size):
                    keys, mask = key_fn(char_codes[start : start + chunk_size])
                    rows = length_group.take(start + mask.nonzero()[0])
                    yield rows.append_column("key", pa.array(keys[mask].view(np.int64)))

    return vocabulary.mapInArrow(
        explode_batches, vocabulary.selectExpr("*", "0L AS key").schema.toNullable()
    )


def find_one_edit_pairs(vocabulary: Staged, symbols: int = 8) -> DataFrame:
    """Return (word, other, other_n) pairs at edit distance 1, in both directions, from staged distinct (word, n) rows.

    The result may contain duplicates, since different edits can produce the same word.
    """
    require_at_least(1, symbols=symbols)
    spark = vocabulary.frame.sparkSession
    num_partitions = compute_task_count(
        spark, compute_chunk_count(spark, vocabulary.rows, Limit.TASK_ROWS.of(spark))
    )
    words = vocabulary.frame.repartition(num_partitions, "word")

    def compute_word_keys(char_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = _WordMatrix(char_codes, symbols).own_keys()
        return keys, np.ones(keys.shape, dtype=bool)

    bloom_filter = BloomFilter.of(
        _explode_join_keys(words.select("word"), compute_word_keys),
        "key",
        _MOST_SEGMENTS * vocabulary.rows // 2,
    ).for_tasks()

    def compute_neighbour_keys(char_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = np.sort(_WordMatrix(char_codes, symbols).neighbour_keys(), axis=1)
        mask = might_contain(bloom_filter.value, keys)
        mask[:, 1:] &= keys[:, 1:] != keys[:, :-1]
        return keys, mask

    word_keys = _explode_join_keys(words, compute_word_keys).selectExpr(
        "key", "word AS other", "n AS other_n"
    )
    candidates = _explode_join_keys(words.select("word"), compute_neighbour_keys).join(
        word_keys.hint("merge"), "key"
    )
    return candidates.filter("word != other AND levenshtein(word, other, 1) = 1").drop(
        "key"
    )


def _resolve_roots(edges: DataFrame) -> Staged:
    """Resolve distinct, acyclic (word, form) edges to (word, root). Pointer jumping doubles the hops per iteration."""
    roots = stage_as_table(edges.selectExpr("word", "form AS root"), moved="count(*)")
    while roots.measures["moved"]:
        next_hops = roots.frame.selectExpr("word AS root", "root AS further")
        next_roots = join_dimension(
            roots.frame, next_hops, "root", "left", roots.bytes
        ).selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        roots = stage_as_table(next_roots, moved="count_if(moved)")
    return roots


def extract_words(documents: DataFrame, min_length: int = 1) -> DataFrame:
    """Replace `text` with `word`, emitting one row per run of at least `min_length` Latin-1 letters.

    Only A-Z are lowercased. A null or empty text produces no rows.
    """
    require_at_least(1, min_length=min_length)
    matches = F.regexp_extract_all(
        "text", F.lit(f"{_LETTER_PATTERN}{{{min_length},}}"), 0
    )
    words = documents.select(
        *columns_except(documents, ["text", "word"]), F.explode(matches).alias("word")
    )
    return words.withColumn(
        "word",
        F.expr(
            f"IF(length(word) = octet_length(word), lower(word), {ascii_lower('word')})"
        ),
    )


def group_variants(
    uses: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    min_ratio: int = 10,
    symbols: int = 8,
) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) for the vocabulary of `uses` (one row per `word` occurrence).

    The vocabulary contains words with at least `min_length` code points and a count `n` of at least `min_count`.
    `n_near` counts a word's neighbours at Levenshtein distance 1. The most frequent neighbour, with ties broken by
    code point order, is the word's canonical `form` if its count `form_n` is at least `min_ratio` times `n`;
    otherwise both are null. `root` is found by following `form` transitively and may be the word itself.
    `symbols` is the size of the reduced alphabet and does not affect the result.

    Null words and other columns are ignored, duplicate rows are counted, and empty input produces no rows.
    """
    require_at_least(1, min_length=min_length, min_count=min_count)
    require_at_least(2, min_ratio=min_ratio)
    eligible_words = uses.selectExpr("make_valid_utf8(word) AS word").filter(
        f"length(word) >= {min_length}"
    )
    vocabulary = stage_as_table(
        eligible_words.groupBy("word")
        .agg(F.expr("count(*) AS n"))
        .filter(f"n >= {min_count}")
    )
    # collect_set is safe here because the alphabet size bounds the number of neighbours per word.
    neighbours_agg = F.expr("collect_set(struct(-other_n AS rarity, other)) AS near")
    neighbours = (
        find_one_edit_pairs(vocabulary, symbols).groupBy("word").agg(neighbours_agg)
    )
    top_neighbours = neighbours.selectExpr(
        "word", "size(near) AS n_near", "array_min(near) AS best"
    )
    forms = stage(
        vocabulary.frame.join(top_neighbours.hint("merge"), "word", "left")
        .selectExpr(
            "word",
            "n",
            "n_near",
            f"IF(-best.rarity >= {min_ratio} * n, best, NULL) AS usual",
        )
        .selectExpr(
            "word",
            "usual.other AS form",
            "n",
            "coalesce(n_near, 0L) AS n_near",
            "-usual.rarity AS form_n",
        )
    ).frame
    with_roots = join_dimension(
        forms, _resolve_roots(forms.filter("form IS NOT NULL")), "word", "left"
    )
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
