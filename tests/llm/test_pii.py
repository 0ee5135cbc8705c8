"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import tagger
from shelfrank.llm.pii import find_pii, fit_tagger, mask_pii
from shelfrank.llm.pii_patterns import generate_synthetic_value, find_pattern_spans
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_conflicting_columns,
)

CARD_NUMBER = "4111111111111111"
FRAGMENTS = [
    "a",
    "@",
    ".",
    "_",
    "-",
    " ",
    "+",
    "(",
    "1",
    "256",
    "0007",
    "1.2.",
    "b.c",
    "5550100",
    CARD_NUMBER,
    "é",
    "٣",
]


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def is_luhn_valid(candidate: str) -> bool:
        doubled = [
            digit * (1 + index % 2)
            for index, digit in enumerate(reversed(extract_digits(candidate)))
        ]
        return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate: 16 <= len(extract_digits(candidate)) <= 19
            and is_luhn_valid(candidate),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(deadline=None, derandomize=True, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_linear_time_patterns_match_reference(text):
    assert list(find_pattern_spans(text)) == reference_spans(text)


def test_long_character_runs_are_scanned_in_linear_time():
    assert (
        list(find_pattern_spans("a" * 1_000_000 + " @ " + "9" * 1_000_000 + ".1.1.1"))
        == []
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in tagger.init_weights(3, 2, rng).items()
    }
    windows = rng.integers(6, size=(7, 4))
    tags = rng.integers(3, size=(7, 4))
    _, gradients = tagger.loss_and_gradients(weights, windows, tags)
    for name, values in weights.items():
        epsilon = rng.normal(0, 1e-6, values.shape)
        perturbed = (weights | {name: values + delta} for delta in (epsilon, -epsilon))
        loss_plus, loss_minus = (
            tagger.loss_and_gradients(params, windows, tags)[0] for params in perturbed
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * epsilon).sum(), rel=1e-4
        ), name


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(2)
    lengths = np.array([3, 6, 1, 4])
    emissions = rng.normal(size=(14, 3))
    transitions = rng.normal(size=(3, 3))
    starts = np.array([0, 3, 9, 10])
    tags = tagger.viterbi(emissions, transitions, starts, lengths)
    for start, length in zip(starts, lengths, strict=True):
        paths = np.pad(list(product(range(3), repeat=length)), ((0, 0), (1, 1)))
        path_scores = emissions[start + np.arange(length), paths[:, 1:-1]].sum(axis=1)
        path_scores += transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        assert (
            tags[start : start + length].tolist()
            == paths[path_scores.argmax(), 1:-1].tolist()
        )


@pytest.fixture(scope="module")
def weights(spark):
    return fit_tagger(
        make_documents(
            spark,
            [(n, random_text(n, 50).capitalize() + ".") for n in range(200)]
            + EDGE_CASE_ROWS,
        )
    )


def collect_pii_spans(spark, weights, texts: list[str]) -> list[list[tuple]]:
    rows = find_pii(make_documents(spark, list(enumerate(texts))), weights).collect()
    return [
        [
            (span.kind, row.text[span.start : span.stop], span.by_pattern)
            for span in row.pii
        ]
        for row in rows
    ]


def test_tagger_detects_pii_missed_by_patterns_without_false_positives(spark, weights):
    expected = [
        ("email", "sam.doe@example.org", True),
        ("email", "sam[at]example.org", False),
        ("ip", "192.0.2.17", True),
        ("card", CARD_NUMBER, True),
        ("card", "4111 1111 1111 1112", False),
        ("phone", "+1 (202) 555-0100", True),
        ("phone", "(202) 555-0100", False),
    ]
    texts = [f"😀 write to {value} through the night" for _, value, _ in expected]
    non_pii = (
        "the house of 2024-03-01 with version 4.0 and 1,500 people at 12:30 should"
    )
    assert collect_pii_spans(spark, weights, [*texts, non_pii]) == [
        *([span] for span in expected),
        [],
    ]


def test_ignores_year_ranges_decimals_isbns_and_timestamps(spark, weights):
    non_pii = [
        "1990-2000 and 2001-2010",
        "3.14159265358979",
        "ISBN 978-3-16-148410-0",
        "2024-03-01 12:30:45",
    ]
    assert collect_pii_spans(
        spark, weights, [f"The range {value} held." for value in non_pii]
    ) == [[]] * len(non_pii)


def test_reconciling_only_windows_with_spans_matches_reconciling_all(
    weights, monkeypatch
):
    rng = random.Random(1)
    snippets = [
        f"{random_text(n, rng.randrange(150))} {generate_synthetic_value(rng)[1]}"
        for n in range(240)
    ]
    snippets_by_doc = [snippets[start::80] for start in range(80)]
    spans = tagger.tag_spans(weights, texts := list(map(" ".join, snippets_by_doc)))
    monkeypatch.setattr(
        tagger, "_has_span", lambda scores, _: np.ones(scores.shape[2], dtype=bool)
    )
    assert tagger.tag_spans(weights, texts) == spans and sum(map(len, spans)) > 100


def test_detects_spans_across_window_boundaries(spark, weights):
    texts = [
        f"{random_text(1, 400)[-length:]} 4111 1111 1111 1112 and {random_text(2, 20)}"
        for length in range(330, 800)
    ]
    assert collect_pii_spans(spark, weights, texts) == [
        [("card", "4111 1111 1111 1112", False)]
    ] * len(texts)


def test_tagger_learns_new_formats_from_labelled_spans(spark):
    def make_labelled_row(seed: int) -> tuple:
        name = random_text(seed, 1)
        formats = [
            f"0{seed + 100}/{seed + 54321}",
            f"x{seed + 1000}",
            f"{name}{{at}}{name[1:]}{{dot}}org",
        ]
        prefix = random_text(seed, 10) + " "
        value = formats[seed % 3]
        span = (
            "email" if "{" in value else "phone",
            len(prefix),
            len(prefix) + len(value),
        )
        return f"{prefix}{value} {random_text(-seed, 9)}", [span]

    schema = "text string, marked array<struct<kind: string, start: int, stop: int>>"
    labelled_df = make_df(
        spark,
        [
            *map(make_labelled_row, range(400)),
            (None, None),
            ("a", [None, ("name", 0, 1)]),
        ],
        schema,
    )
    trained_weights = fit_tagger(labelled_df, spans="marked")
    expected = [
        ("phone", "0999/12345"),
        ("phone", "x4821"),
        ("email", "samuel{at}example{dot}org"),
    ]
    actual = collect_pii_spans(
        spark, trained_weights, [f"people with {value} should" for _, value in expected]
    )
    assert actual == [[(*span, False)] for span in expected]


def test_masks_pii_and_handles_edge_case_rows(spark, weights):
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [*EDGE_CASE_ROWS, (1, f"to a@192.0.2.17 with {CARD_NUMBER} and")]
        ),
        "pii",
        "masked",
        "row",
    )
    expected = [*EDGE_CASE_ROWS, (1, "to [EMAIL] with [CARD] and")]
    assert [tuple(row) for row in mask_pii(docs_df, weights).collect()] == [
        (*row, *["extra"] * 4) for row in expected
    ]
    assert [len(row.pii) for row in find_pii(docs_df, weights).collect()] == [0] * len(
        EDGE_CASE_ROWS
    ) + [3]
    assert (
        collect_pii_spans(spark, weights, [None]) == [[]]
        and collect_pii_spans(spark, weights, []) == []
    )
    assert fit_tagger(make_documents(spark, []), steps=1).keys() == weights.keys()
