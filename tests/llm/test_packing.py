"""Test sequence packing against the tokenizer's ids and sequential best-fit decreasing. All texts are synthetic."""

import os
import random
import struct
from bisect import bisect_left, insort
from collections import defaultdict
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfrank.llm import packing
from shelfrank.llm.frames import read_tokenizer_file
from shelfrank.llm.token_ids import DEFAULT_TOKENIZER, Encoder, add_token_ids
from tests.helpers import configured, make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_conflicting_columns

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


@cache
def library(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_file(None, name).decode())


@cache
def encoder() -> Encoder:
    return Encoder.of(read_tokenizer_file(None, DEFAULT_TOKENIZER).decode())


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_pieces(text: str | None, capacity: int) -> list[tuple]:
    """Return the expected (piece, start, length, ids) tuples for one document."""
    ids = [*library().encode(text or "", add_special_tokens=False).ids, 2]
    spans = [(max(stop - capacity, 0), stop) for stop in range(len(ids), 0, -capacity)][
        ::-1
    ]
    return [
        (piece, start, stop - start, pack_token_ids(ids[start:stop]))
        for piece, (start, stop) in enumerate(spans)
    ]


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_and_count_sequences(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


FRAGMENTS = [
    "a",
    "Z",
    "7",
    "é",
    "😀",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    ".",
    "!?",
    "'s",
    "'",
    "<|endoftext|>",
    "<|",
]


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
@settings(max_examples=500, deadline=None, database=None)
def test_chunked_encoding_matches_full_text_encoding(texts):
    (actual,) = encoder()(pa.array([text.encode() for text in texts], pa.binary()))
    assert actual.to_pylist() == [
        pack_token_ids(library().encode(text, add_special_tokens=False).ids)
        for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    name = "word_bpe_49k.json"
    text = "The  Quick. brown,fox"
    (row,) = add_token_ids(
        make_documents(spark, [(1, text)]), str(Path(os.environ["TOKENIZER_DIR"], name))
    ).collect()
    assert row.ids == pack_token_ids(
        library(name).encode(text, add_special_tokens=False).ids
    )


def test_edge_case_documents_round_trip_through_sequences(spark, either_plan):
    rows = [*EDGE_CASE_ROWS, *((n, " a" * n) for n in (62, 63, 64, 127, 128))]
    pieces_df = packing.split_into_pieces(
        with_conflicting_columns(
            make_documents(spark, rows), "Length", "ids", "offset", "row", "size"
        ),
        64,
    )
    packed_df = packing.pack_pieces(pieces_df, 64)
    pieces = packed_df.collect()
    expected = [
        (doc_id, *piece)
        for doc_id, text in rows
        for piece in reference_pieces(text, 64)
    ]
    actual = [
        (piece.doc_id, piece.piece, piece.start, piece.length, piece.ids)
        for piece in pieces
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert {(p.row, p.size, p["odd.name"]) for p in pieces} == {("extra",) * 3}

    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(pieces, 64)
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset :][: 4 * piece.length] == piece.ids
            and len(sequence.ids) == 4 * sequence.n_tokens
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


LENGTH_DISTRIBUTIONS = {
    "even": lambda rng: rng.randint(1, 1024),
    "mostly_short": lambda rng: min(1024, 1 + int(rng.lognormvariate(4.5, 1))),
    "around_a_third": lambda rng: rng.randint(250, 520),
    "a_third_empty": lambda rng: rng.choice([1, 700, rng.randint(1, 1024)]),
}


@pytest.mark.parametrize("shape", LENGTH_DISTRIBUTIONS)
def test_packing_efficiency_is_within_tolerance_of_best_fit_decreasing(spark, shape):
    rng = random.Random(1)
    lengths = [LENGTH_DISTRIBUTIONS[shape](rng) for _ in range(20_000)]
    packed = packing.pack_pieces(
        make_df(spark, [(n, 0, size) for n, size in enumerate(lengths)], PIECES_SCHEMA)
    ).collect()
    assert sorted(row.doc_id for row in packed) == list(range(len(lengths)))
    assert validate_and_count_sequences(packed, 1024) <= 1.001 * best_fit_decreasing(
        lengths, 1024
    )


def test_selects_best_fit_and_resolves_conflicts_by_rank(spark):
    pieces_df = make_df(
        spark, [(n, 0, size) for n, size in enumerate([6, 7, 3, 3, 3])], PIECES_SCHEMA
    )
    expected = [(0, 1, 0), (1, 0, 0), (2, 0, 7), (3, 1, 6), (4, 2, 0)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for df in (pieces_df, pieces_df.repartition(3)):
            assert (
                collect_sorted(
                    packing.pack_pieces(df, 10).select(
                        "doc_id", "sequence_id", "offset"
                    )
                )
                == expected
            )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack_pieces(
            make_df(spark, [(1, 0, 5), (2, 0, length)], PIECES_SCHEMA), 10
        )


def test_handles_empty_input(spark):
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(make_documents(spark, []))
    )
    assert (
        collect_sorted(packed_df)
        == collect_sorted(packing.assemble_sequences(packed_df))
        == []
    )
