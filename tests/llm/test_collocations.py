"""Test collocation mining against a brute-force n-gram count. All texts are synthetic."""

import random
import re
import string
from collections import Counter, defaultdict

import pytest

from shelfrank.llm.chunk_dictionary import ChunkDictionary
from shelfrank.llm.collocations import mine_collocations, rank_phrases
from shelfrank.operators.staging import stage
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, with_conflicting_columns

TEXTS_SCHEMA = "text string, lang string"


def reference_counts(rows: list[tuple], max_words: int) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowered = (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
        for segment in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", segment)
            for size in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*(words[n:] for n in range(size)), strict=False)
                )
    return counts


def reference_collocations(
    rows: list[tuple], max_words: int = 3, min_count: int = 10, top: int = 2000
) -> list[tuple]:
    results = []
    for lang, counts in sorted(reference_counts(rows, max_words).items()):
        candidates = {
            " ".join(words): words
            for words, freq in counts.items()
            if len(words) > 1 and freq >= min_count
        }
        total, scored = (
            sum(count for words, count in counts.items() if len(words) == 1),
            [],
        )
        for phrase, words in candidates.items():
            freq, split_counts = counts[words], [
                (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            score, _, left, right = min(
                (10**6 * freq * freq // (x * y), k, x, y)
                for k, (x, y) in enumerate(split_counts)
            )
            containing_ngrams = (
                ngram
                for other, ngram in candidates.items()
                if other != phrase and f" {phrase} " in f" {other} "
            )
            if all(100 * counts[ngram] < 50 * freq for ngram in containing_ngrams):
                scored.append((phrase, freq, left, right, total, score))
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        results += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return results


def make_synthetic_rows() -> list[tuple]:
    rng = random.Random(1)
    fragments = [
        "New York",
        "new york city hall",
        "a",
        "a",
        "É",
        "é",
        "😀",
        "￿",
        "of it",
        "ad hoc",
        "b",
    ]
    separators = [" "] * 12 + ["  ", "\t", ". ", ",", "\r\n", "\v", "?!"]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(separators)
            for _ in range(rng.randrange(80))
        )
        for _ in range(150)
    ]
    return [
        (text, rng.choice(["en", "en", "und", None, ""]))
        for text in [*texts, *(text for _, text in EDGE_CASE_ROWS)]
    ]


@pytest.mark.parametrize(("overlap", "modulus"), [(1, 2), (2, 1), (2, 3), (3, 10**9)])
def test_overlaps_are_counted_once_regardless_of_chunk_boundaries(
    spark, overlap, modulus
):
    rows = make_synthetic_rows()
    tables = ChunkDictionary.of(
        make_df(spark, rows, TEXTS_SCHEMA), overlap, modulus
    ).frequent_phrases(min_count=2)
    counts = reference_counts(rows, overlap + 1)
    expected = [
        (lang, " ".join(words), n)
        for lang, lang_counts in counts.items()
        for words, n in lang_counts.items()
        if n >= 2
    ]
    assert sorted(
        tuple(row) for table in tables for row in table.frame.collect() if row.phrase
    ) == sorted(expected)


def test_dictionary_deduplicates_passage_regardless_of_context(spark):
    passage = random_text("passage", 1000)
    rows = [
        (f"{random_text(n, n % 7)} {passage} {random_text(-n, 3)}", "en")
        for n in range(40)
    ]
    chunks = ChunkDictionary.of(
        make_df(spark, rows, TEXTS_SCHEMA), modulus=8
    ).chunks.collect()
    assert sum(len(row.chunk) for row in chunks) < 3 * len(passage)


@pytest.mark.parametrize(
    "settings", [{}, {"max_words": 4, "min_count": 25, "top": 30}, {"max_words": 2}]
)
def test_collocations_match_reference(spark, settings):
    rows = make_synthetic_rows()
    corpus = with_conflicting_columns(
        make_df(spark, rows, TEXTS_SCHEMA), "chunk", "count", "phrase"
    )
    assert collect_sorted(
        mine_collocations(corpus, **settings)
    ) == reference_collocations(rows, **settings)


def test_top_k_handles_ties_and_nested_phrases(spark, either_plan):
    rows = (
        [("ad hoc. new york city. x y z", "en")] * 10
        + [("new york. x y", "en")] * 10
        + [("x y", "en")]
    )
    rows += [(f"w{n} v{n}", "de") for n in range(60)] * 10
    actual = collect_sorted(
        mine_collocations(make_df(spark, rows, TEXTS_SCHEMA), top=4)
    )
    assert actual == reference_collocations(rows, top=4)
    assert [row[2] for row in actual if row[0] == "en"] == [
        "x y",
        "ad hoc",
        "new york city",
        "x y z",
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 10**15
    schema = "lang string, phrase string, count bigint"
    unigrams = stage(
        make_df(
            spark,
            [("en", "", 3 * freq), ("en", "x", freq + 1), ("en", "y", freq)],
            schema,
        )
    )
    (row,) = rank_phrases(
        [unigrams, stage(make_df(spark, [("en", "x y", freq)], schema))]
    ).collect()
    assert row.score == 999_999


@pytest.mark.parametrize("rows", [[], [(None, None), ("", "en"), (" . ", "en")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert collect_sorted(mine_collocations(make_df(spark, rows, TEXTS_SCHEMA))) == []
