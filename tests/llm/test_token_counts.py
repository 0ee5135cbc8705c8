"""Test that incremental token counts match re-encoding the edited text from scratch."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfrank.llm.frames import read_tokenizer_file
from shelfrank.llm.token_counts import (
    DEFAULT_RANKS_FILE,
    EDITS_TYPE,
    count_tokens,
    materialize_token_counts,
    make_token_counter,
)
from shelfrank.llm.token_tree import TokenTree
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\u00a0",
    "\x1c",
    "'",
    "'s",
    "ll",
    "the",
    "ing",
    "20",
    "...",
    "漢字",
    "。",
    "😀",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
FRACTIONS = st.floats(0, 1)


@pytest.fixture(scope="module")
def count():
    return make_token_counter(read_tokenizer_file(None, DEFAULT_RANKS_FILE))


@settings(deadline=None, derandomize=True, database=None, max_examples=400)
@given(
    text=TEXTS,
    edits=st.lists(st.tuples(FRACTIONS, FRACTIONS, TEXTS), max_size=8),
    leaf_chars=st.integers(1, 9),
)
def test_token_tree_sums_stay_exact_after_edits(count, text, edits, leaf_chars):
    tree = TokenTree.of(text, count, leaf_chars)
    for *fractions, replacement in edits:
        start, stop = sorted(round(fraction * len(text)) for fraction in fractions)
        tree.replace(start, stop, replacement, count, leaf_chars)
        text = text[:start] + replacement + text[stop:]
    assert (tree.text(), tree.chars[1], tree.tokens[1]) == (
        text,
        len(text),
        count(text),
    )
    assert all(
        tree.tokens[n] == sum(tree.tokens[2 * n : 2 * n + 2])
        for n in range(1, len(tree.tokens) // 2)
    )


def test_edge_case_counts_match_reference_tokenizer(spark):
    tokenizer = Tokenizer.from_str(
        read_tokenizer_file(None, "byte_bpe_50k.json").decode()
    )
    actual = count_tokens(
        with_conflicting_columns(
            make_documents(spark, EDGE_CASE_ROWS), "n_tokens", "token_tree", "edits"
        )
    ).collect()
    expected = [
        (*row, len(tokenizer.encode(row[1] or "", add_special_tokens=False)))
        for row in EDGE_CASE_ROWS
    ]
    assert [(row.doc_id, row.text, row.n_tokens) for row in actual] == expected
    assert count_tokens(make_documents(spark, [])).collect() == []


def test_incremental_run_reencodes_only_around_edits(spark, count, tmp_path):
    text = random_text(1, 20_000)
    count_tokens(make_documents(spark, [(1, text), (2, text)])).write.parquet(
        str(tmp_path / "counted")
    )
    stored_df = spark.read.parquet(str(tmp_path / "counted")).withColumns(
        {
            "edits": F.expr("array(struct(5000, 5040, 'new'))"),
            "text": F.expr("IF(doc_id = 2, upper(text), text)"),
        }
    )
    edited_row, stale_row = sorted(
        count_tokens(stored_df, edits="edits", trees="token_tree").collect()
    )
    assert (
        edited_row.text == text[:5000] + "new" + text[5040:]
        and edited_row.encoded_chars < 400
    )
    assert (edited_row.n_tokens_before, edited_row.n_tokens) == (
        count(text),
        count(edited_row.text),
    )
    assert stale_row.n_tokens == count(
        stale_row.text
    ) and stale_row.encoded_chars > len(text)


def test_applies_thousands_of_edits_to_long_text_incrementally(spark, count):
    edited_text = text = random_text(2, 100_000)
    starts = random.Random(3).choices(range(len(text) // 2), k=3000)
    edits = [
        (start, start + start % 30, random_text(start, 200 if start % 100 == 0 else 2))
        for start in starts
    ]
    for start, stop, replacement in edits:
        edited_text = edited_text[:start] + replacement + edited_text[stop:]
    stored_df = materialize_token_counts(
        make_df(spark, [(text, edits)], f"text string, edits {EDITS_TYPE}")
    )
    row = count_tokens(stored_df, edits="edits", trees="token_tree").first()
    assert (row.text, row.n_tokens) == (
        edited_text,
        count(edited_text),
    ) and row.encoded_chars < 300 * len(edits)


def test_handles_null_and_out_of_range_edits(spark, count):
    cases = [
        (
            "one two",
            [
                None,
                (None, 2, "x"),
                (3, None, "!"),
                (5, 99, None),
                (-4, 1, "O"),
                (2, 0, "-"),
            ],
            "On-e! ",
        ),
        ("one two", [(0, 7, ""), (9, 9, "again")], "again"),
        (None, [(0, 0, "new")], "new"),
        ("same", None, "same"),
    ]
    df = make_df(spark, cases, f"text string, changes {EDITS_TYPE}, expected string")
    for row in count_tokens(df, edits="changes").collect():
        assert (row.text, row.n_tokens) == (row.expected, count(row.expected))
