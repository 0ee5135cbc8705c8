"""Test SentencePiece encoding against the sentencepiece library and check lossless round trips."""

from itertools import combinations, pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shelfrank.llm.frames import read_tokenizer_file
from shelfrank.llm.piece_model import PieceModel, read_model_type
from shelfrank.llm.pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_batch,
    encode_pieces,
)
from tests.helpers import make_df, get_physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_conflicting_columns

FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "\n",
    "▁",
    "a",
    "the",
    "tion",
    "ing",
    "é",
    ".",
    "...",
    "=",
    "12",
    "<s>",
    "😀",
    "漢",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    ),
    min_size=1,
)
DETERMINISTIC_SETTINGS = settings(
    deadline=None, derandomize=True, database=None, max_examples=150
)


def with_model_type(model_type: int) -> bytes:
    """Return the default model with its type overridden by an appended protobuf field, which takes precedence."""
    return (
        read_tokenizer_file(None, DEFAULT_MODEL) + b"\x12\x02\x18" + bytes([model_type])
    )


@pytest.fixture(scope="module")
def bpe():
    return PieceModel(with_model_type(2), read_model_type(with_model_type(2)))


@pytest.fixture(scope="module")
def unigram():
    return PieceModel(with_model_type(1), read_model_type(with_model_type(1)))


@DETERMINISTIC_SETTINGS
@given(texts=TEXTS)
def test_bpe_ids_match_sentencepiece(bpe, texts):
    assert encode_batch(bpe, pa.array(texts)).to_pylist() == [
        bpe.processor.encode(text) for text in texts
    ]


@DETERMINISTIC_SETTINGS
@given(words=st.lists(st.text("aehinorst", min_size=1, max_size=14), min_size=1))
def test_unigram_path_scores_match_sentencepiece(unigram, words):
    for word, ids in zip(
        words, encode_batch(unigram, pa.array(words)).to_pylist(), strict=True
    ):
        assert unigram.processor.decode(ids) == word
        assert sum(unigram.processor.get_score(ids)) == sum(
            unigram.processor.get_score(unigram.processor.encode(word))
        )


def test_by_score_selects_highest_scoring_segmentation(spark, bpe):
    processor = bpe.processor
    words = [
        "".join(parts)
        for parts in product(
            ["the", "in", "re"], ["", "st", "ar"], ["", "e", "ing", "tion"]
        )
    ]
    for row in encode_pieces(
        make_documents(spark, list(enumerate(words))), verify=True, by_score=True
    ).collect():
        prefixed, positions = f"▁{row.text}", range(1, len(row.text) + 1)
        segmentations = (
            splits
            for n_splits in range(len(prefixed))
            for splits in combinations(positions, n_splits)
        )
        paths = [
            processor.piece_to_id(
                [prefixed[a:b] for a, b in pairwise([0, *splits, len(prefixed)])]
            )
            for splits in segmentations
        ]
        scores = {
            tuple(ids): sum(processor.get_score(ids))
            for ids in paths
            if processor.unk_id() not in ids
        }
        assert row.round_trip and scores[tuple(row.piece_ids)] == max(scores.values())


def test_rejects_unsupported_model_types():
    with pytest.raises(ValueError, match="unigram and BPE"):
        read_model_type(with_model_type(4))


def test_edge_case_rows_round_trip_without_shuffle(spark):
    processor = SentencePieceProcessor(
        model_proto=read_tokenizer_file(None, DEFAULT_MODEL)
    )
    encoded_df = encode_pieces(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS), "piece_ids"),
        verify=True,
    )
    expected = [
        (*row, "extra", None if row[1] is None else processor.encode(row[1]), True)
        for row in EDGE_CASE_ROWS
    ]
    assert [
        tuple(row) for row in encoded_df.collect()
    ] == expected and "Exchange" not in get_physical_plan(encoded_df)
    assert [
        (row.doc_id, row.text)
        for row in decode_pieces(encoded_df.drop("text")).collect()
    ] == EDGE_CASE_ROWS
    assert decode_pieces(encode_pieces(make_documents(spark, []))).collect() == []


def test_handles_lossy_texts_and_invalid_ids(spark):
    assert (
        not encode_pieces(make_documents(spark, [(1, "a▁b")]), verify=True)
        .first()
        .round_trip
    )
    ids = [[1, 264, 2], [264, -1], [10**6], [None], [3 + 0xC3]]
    ids_df = make_df(spark, list(zip(ids)), "piece_ids array<int>")
    assert [row.text for row in decode_pieces(ids_df).collect()] == [
        "a",
        None,
        None,
        None,
        "\ufffd",
    ]
