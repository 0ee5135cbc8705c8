"""Segmenting and embedding a full batch of titles must use little memory beyond the result. All data is synthetic."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shelfrank.functions.arrays import to_matrix
from shelfrank.functions.dense import mean_vectors
from shelfrank.operators.titles import dictionary_segmenter
from tests.helpers import make_df, numpy_within

NUM_TITLES = 10_000


def test_segmentation_converts_titles_to_python_objects_in_chunks(
    spark, either_plan, monkeypatch
):
    udf_funcs, arrow_udf = [], F.arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: udf_funcs.append(func)
        or arrow_udf(return_type)(func),
    )
    dictionary_df, stop_words_df = (
        make_df(spark, [(word,)], "word string") for word in ("绿茶", "的")
    )
    dictionary_segmenter(dictionary_df, stop_words_df).cut(
        make_df(spark, [("绿茶",)], "title string")
    )
    segment_with_broadcast, segment_with_row_vocab = udf_funcs
    spans = pa.array([["绿茶的杯"] * 8 + [f"x{i}"] for i in range(NUM_TITLES)])
    row_vocabs = pa.array(
        [[{"text": "绿茶", "kind": "word"}, {"text": "的", "kind": "stop"}]]
        * NUM_TITLES
    )
    with numpy_within(3):
        words = (
            segment_with_broadcast(spans)
            if either_plan == "small"
            else segment_with_row_vocab(spans, row_vocabs)
        )
    assert words.to_pylist() == [
        ["绿茶", "杯"] * 8 + [f"x{i}"] for i in range(NUM_TITLES)
    ]


def test_mean_vectors_holds_one_copy_of_batch_vectors():
    sentences = pa.array([["tea", "unknown"]] * NUM_TITLES)
    embeddings = np.arange(200, dtype=np.float32).reshape(1, -1)
    with numpy_within(20):
        means = mean_vectors(sentences, pa.array(["tea"]), embeddings)
    assert np.array_equal(
        to_matrix(means.field("vector")), np.tile(embeddings / 2, (NUM_TITLES, 1))
    )
