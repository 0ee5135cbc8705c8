"""Property-based tests for the NumPy helpers used inside Spark tasks. These run without Spark."""

from collections import defaultdict
from itertools import product
from math import log

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.functions.dense import Candidates
from shelfrank.functions.sparse import Rule, blend_block, select_cell_indices
from shelfrank.functions.words import (
    CONTEXT_WEIGHT,
    cut_likeliest,
    cut_longest,
    word_lengths_by_first_char,
)

settings.register_profile(
    "repeatable", deadline=None, derandomize=True, database=None, max_examples=200
)
settings.load_profile("repeatable")

IDS = st.sampled_from(["a", "B", "b", "é", "😀", "￿"])
SCORES = st.sampled_from([-2.0, -0.5, 0.0, 0.5, 1.0, 3.0])
RULES = st.builds(Rule, limit=st.integers(1, 4), floor=st.none() | SCORES)


def reference_top_k(scores: dict, rule: Rule) -> list[tuple]:
    eligible = [
        (item_id, s)
        for item_id, s in scores.items()
        if rule.floor is None or round(s, 9) >= rule.floor
    ]
    return sorted(eligible, key=lambda entry: (-round(entry[1], 9), entry[0]))[
        : rule.limit
    ]


@given(st.lists(st.tuples(SCORES, st.sampled_from([0, 1e-12, -1e-12, 1e-9]))), RULES)
def test_top_k_ignores_noise_below_rounding_precision(cells, rule):
    scores = [score + noise for score, noise in cells]
    selected = select_cell_indices(np.zeros(len(scores), int), np.array(scores), rule)
    assert selected.tolist() == [
        index for index, _ in reference_top_k(dict(enumerate(scores)), rule)
    ]


@given(
    st.dictionaries(
        st.tuples(IDS, IDS),
        st.tuples(st.none() | SCORES, st.none() | SCORES, st.none() | IDS),
    ),
    st.dictionaries(IDS, st.dictionaries(IDS, SCORES)),
    RULES,
    st.sampled_from([sum, max]),
)
def test_blend_block_matches_reference_implementation(terms, lists, rule, agg_func):
    excluded_pairs = {
        (owner, excluded_id) for (owner, _), (_, _, excluded_id) in terms.items()
    }
    contributions = defaultdict(lambda: defaultdict(list))
    for (owner, via), (weight, bonus, _) in terms.items():
        if via in lists and bonus is not None:
            contributions[owner][via].append(bonus)
        for item_id, score in lists.get(via, {}).items():
            if weight is not None and (owner, item_id) not in excluded_pairs:
                contributions[owner][item_id].append(weight * score)
    expected = {
        owner: reference_top_k(
            {item_id: agg_func(s) for item_id, s in items.items()}, rule
        )
        for owner, items in contributions.items()
    }

    id_type, score_type = pa.string(), pa.float64()
    term_schema = pa.schema(
        {
            "owner": id_type,
            "via": id_type,
            "weight": score_type,
            "bonus": score_type,
            "barred": id_type,
        }
    )
    list_schema = pa.schema(
        {"owner": id_type, "ids": pa.list_(id_type), "scores": pa.list_(score_type)}
    )
    term_rows = [
        dict(zip(term_schema.names, key + value, strict=True))
        for key, value in terms.items()
    ]
    list_rows = [
        {"owner": via, "ids": list(items), "scores": list(items.values())}
        for via, items in lists.items()
    ]
    list_table = pa.Table.from_pylist(list_rows, list_schema).rename_columns(
        {"owner": "name"}
    )
    result = blend_block(
        pa.Table.from_pylist(term_rows, term_schema),
        list_table,
        agg_func.__name__,
        rule,
        list_schema,
    )
    actual = {
        row["owner"]: list(zip(row["ids"], row["scores"], strict=True))
        for row in result.to_pylist()
    }
    assert actual == {owner: items for owner, items in expected.items() if items}


VECTORS = st.lists(st.tuples(IDS, st.lists(SCORES, min_size=2, max_size=2)), min_size=1)


@given(VECTORS, VECTORS, st.integers(1, 4), st.integers(1, 3))
def test_nearest_uses_max_cosine_per_id_pair_across_batches(
    queries, candidates, k, batch_size
):
    expected = defaultdict(dict)
    for (owner, a), (item_id, b) in product(queries, candidates):
        cosine = np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b) or 1)
        expected[owner] |= (
            {}
            if item_id == owner
            else {item_id: max(cosine, expected[owner].get(item_id, -1))}
        )

    query_table = pa.Table.from_pylist(
        [{"owner": o, "vector": v, "barred": [o]} for o, v in sorted(queries)]
    )
    index = Candidates(
        pa.Table.from_pylist(
            [{"id": item_id, "vector": v} for item_id, v in candidates]
        ),
        unit=True,
    )
    actual = pa.Table.from_batches(
        index.nearest(query_table.to_batches(batch_size), k)
    ).to_pylist()
    assert [row["owner"] for row in actual] == sorted(expected)
    for row in actual:
        expected_top_k = reference_top_k(expected[row["owner"]], Rule(limit=k))
        assert row["ids"] == [item_id for item_id, _ in expected_top_k]
        assert row["scores"] == pytest.approx([score for _, score in expected_top_k])


def enumerate_segmentations(text: str, vocab) -> list[list[str]]:
    prefixes = [
        text[:length]
        for length in range(1, len(text) + 1)
        if length == 1 or text[:length] in vocab
    ]
    return (
        [
            [prefix, *rest]
            for prefix in prefixes
            for rest in enumerate_segmentations(text[len(prefix) :], vocab)
        ]
        if text
        else [[]]
    )


WORDS = st.text("甲乙丙", min_size=1, max_size=3)
UNSEGMENTED_TEXTS = st.text("甲乙丙", min_size=1, max_size=8)
FRACTIONS = st.floats(0.001, 1)


@given(UNSEGMENTED_TEXTS, st.sets(WORDS))
def test_cut_longest_uses_forward_maximum_matching(text, vocab):
    assert cut_longest(text, vocab, word_lengths_by_first_char(vocab)) == max(
        enumerate_segmentations(text, vocab)
    )


@given(
    UNSEGMENTED_TEXTS,
    st.dictionaries(WORDS, FRACTIONS),
    st.dictionaries(st.tuples(WORDS, WORDS), FRACTIONS),
)
def test_cut_likeliest_returns_maximum_likelihood_segmentation(
    text, unigram_probs, bigram_probs
):
    unigram_probs = dict.fromkeys(text, 1e-4) | unigram_probs

    def log_likelihood(words: list[str]) -> float:
        pairs = zip(["", *words], words, strict=False)
        return sum(
            log(
                (1 - CONTEXT_WEIGHT) * unigram_probs[p[1]]
                + CONTEXT_WEIGHT * bigram_probs.get(p, 0)
            )
            for p in pairs
        )

    actual = cut_likeliest(
        text, unigram_probs, bigram_probs, word_lengths_by_first_char(unigram_probs)
    )
    assert "".join(actual) == text
    assert log_likelihood(actual) == pytest.approx(
        max(map(log_likelihood, enumerate_segmentations(text, unigram_probs)))
    )
