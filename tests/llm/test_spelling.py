"""Test spelling variant grouping against a brute-force pairwise comparison. Words and misspellings are synthetic."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from shelfrank.llm import spelling
from shelfrank.llm.frames import code_points
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_conflicting_columns


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    prefix_length = next(
        (n for n, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a)
    )
    return a != b and a[prefix_length + (len(a) == len(b)) :] == b[prefix_length + 1 :]


def reference_groups(
    word_counts: Counter, min_length: int = 7, get_neighbours=None
) -> list[tuple]:
    counts = {
        word: n
        for word, n in word_counts.items()
        if word and len(word) >= min_length and n >= 2
    }
    get_neighbours = get_neighbours or (
        lambda word: [other for other in counts if one_edit_apart(word, other)]
    )
    neighbours = {
        word: [other for other in get_neighbours(word) if other in counts]
        for word in counts
    }
    top_neighbours = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: candidate
        for word, candidate in top_neighbours.items()
        if counts[candidate] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w in sorted(counts)
    ]


def collect_variant_groups(spark, word_counts: Counter, **kwargs) -> list[tuple]:
    counts_df = make_df(spark, list(word_counts.items()), "word string, n int")
    words_df = with_conflicting_columns(
        counts_df.selectExpr("word", "explode(sequence(1, n)) AS n"),
        "form",
        "key",
        "other",
    )
    return collect_sorted(spelling.group_variants(words_df, **kwargs))


@pytest.mark.parametrize("symbols", [1, 3, 8])
def test_variant_groups_match_brute_force(spark, symbols):
    rng = random.Random(symbols)
    alphabet = "aaiqbé😀\0"
    word_counts = Counter()
    for length in [*range(1, 14), 31, 32, 33, 40, 41, 64]:
        variants = ["".join(rng.choices(alphabet, k=length))]
        for _ in range(40):
            word = rng.choice(variants)
            index = rng.randint(0, len(word))
            variants.append(
                word[:index]
                + rng.choice([*alphabet, "", "", ""])
                + word[index + rng.randint(0, 1) :]
            )
        word_counts.update(
            {word: rng.choice([1, 2, 2, 3, 20, 30, 300]) for word in variants}
        )
    assert collect_variant_groups(
        spark, word_counts, min_length=1, symbols=symbols
    ) == reference_groups(word_counts, min_length=1)


def test_resolves_chains_breaks_ties_and_enforces_frequency_ratio(spark, either_plan):
    chain = {"b" * step + "a" * (7 - step): 2 * 10**step for step in range(5)}
    tie = {"recieve": 2, "relieve": 20, "recieved": 20}
    word_counts = Counter(
        chain
        | tie
        | {"harbour": 3, "harbours": 29, "harbor": 900, "lonesome": 1, None: 5, "": 5}
    )
    rows = {row[0]: row[1:] for row in collect_variant_groups(spark, word_counts)}
    assert rows["aaaaaaa"] == ("baaaaaa", "bbbbaaa", 2, 1, 20)
    assert rows["recieve"] == ("recieved", "recieved", 2, 2, 20)
    assert rows["harbour"] == (None, "harbour", 3, 1, None)
    assert rows.keys() == {*chain, *tie, "harbour", "harbours"}


def test_words_with_same_reduced_form_do_not_cause_key_skew():
    # With an eight-symbol reduced alphabet, these three letters map to the same symbol.
    words = list(map("".join, product("aiq", repeat=9)))
    keys = spelling._WordMatrix(
        code_points("".join(words)).reshape(-1, 9), 8
    ).own_keys()
    assert np.unique(keys, return_counts=True)[1].max() == 3**4


def test_extract_words_lowercases_only_ascii_and_preserves_other_columns(spark):
    words_df = spelling.extract_words(
        with_conflicting_columns(
            make_documents(spark, [(1, "ÉCOLE d'été×2 Łódź")]), "Word"
        ),
        min_length=2,
    )
    assert collect_sorted(words_df) == [
        (1, "extra", word) for word in ("École", "été×", "ód")
    ]


def test_handles_edge_case_rows_and_very_long_words(spark):
    long_words = [
        (1, " ".join(["ab" * 2500] * 20 + ["ab" * 1200 + "b" + "ab" * 1299] * 2)),
        (2, "x" * 50_000),
    ]
    words_df = spelling.extract_words(
        make_documents(spark, EDGE_CASE_ROWS + long_words)
    )
    expected = reference_groups(Counter(row.word for row in words_df.collect()))
    assert (
        collect_sorted(spelling.group_variants(words_df)) == expected
        and sum(row[1] is not None for row in expected) == 1
    )


def test_handles_empty_input(spark):
    assert (
        collect_sorted(
            spelling.group_variants(spelling.extract_words(make_documents(spark, [])))
        )
        == []
    )
