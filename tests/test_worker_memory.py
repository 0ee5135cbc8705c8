"""Python workers must use bounded memory per task and release it afterwards. All data is synthetic."""

import re
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from shelfrank.functions import memory
from shelfrank.functions.arrays import dictionary_encode_sorted, to_vector_column
from shelfrank.functions.dense import Candidates
from shelfrank.functions.sparse import Rule
from shelfrank.jobs import JOBS
from shelfrank.operators import blending
from shelfrank.operators.co_occurrence import BasketSizes, PairJoin
from shelfrank.operators.nearest import build_index
from shelfrank.streaming.records import deduplicate_stream
from tests.helpers import (
    make_click,
    make_df,
    numpy_within,
    collect_sorted,
    write_tables,
)


@pytest.fixture
def hand_backs(spark, monkeypatch):
    """Return an accumulator that counts memory release calls across all workers."""
    call_count = spark.sparkContext.accumulator(0)
    for module in (memory, blending):
        monkeypatch.setattr(module, "hand_back", lambda: call_count.add(1))
    return call_count


def get_anon_rss_mb() -> float:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def test_free_pages_in_fragmented_heap_are_released_to_os():
    live_arrays, rss_samples = [], []

    def fragment_heap(batches):
        arrays = [np.ones(1 << 13) for _ in range(2048)]
        live_arrays.extend(arrays[63::64])
        rss_samples.append(get_anon_rss_mb())
        yield from batches

    batch = pa.record_batch({"id": [1]})
    assert list(memory.handing_back(fragment_heap)(iter([batch]))) == [batch]
    assert get_anon_rss_mb() < rss_samples[0] - 100


def test_pair_join_releases_memory_in_all_three_steps(spark, hand_backs):
    schema = "ids array<bigint>, audience array<bigint>, norm array<double>, takes array<double>, gives array<double>"
    baskets_df = make_df(
        spark, [([1, 2], [1, 1], [1.0, 1.0], [1.0, 1.0], [1.0, 1.0])], schema
    ).coalesce(1)
    nearest_df = PairJoin(baskets_df, BasketSizes(items=2, cells=4, longest=2)).closest(
        Rule(limit=1)
    )
    assert (
        collect_sorted(nearest_df) == [(1, [2], [1.0]), (2, [1], [1.0])]
        and hand_backs.value == 3
    )


def test_blending_releases_memory_after_each_block(spark, hand_backs):
    lists = blending.stage_lists(
        spark.range(1).selectExpr(
            "id AS owner", "array(7L) AS ids", "array(2D) AS scores"
        )
    )
    terms = blending.Terms(
        spark.range(1).selectExpr("id + 5 AS owner", "id AS via", "3D AS weight"), 1, 1
    )
    assert (
        collect_sorted(blending.blend(terms, lists, Rule(limit=1))) == [(5, [7], [6.0])]
        and hand_backs.value == 1
    )


@pytest.mark.parametrize("goods", [1000, 1_000_000, 10_000_000])
def test_dictionary_encoding_memory_is_bounded_regardless_of_catalogue_size(goods):
    ids = np.random.default_rng(1).integers(-goods, goods, 1 << 20) << 33
    columns = pa.chunked_array(np.split(ids, [0, 1000])), pa.chunked_array(
        [[None, ids[5], None]], pa.int64()
    )
    bytes_before = pa.default_memory_pool().total_bytes_allocated()
    with numpy_within(40):
        labels, (codes, nullable_codes) = dictionary_encode_sorted(*columns)
    assert pa.default_memory_pool().total_bytes_allocated() - bytes_before < 24 << 20
    unique_ids, inverse = np.unique(ids, return_inverse=True)
    assert (
        np.array_equal(labels, unique_ids)
        and np.array_equal(codes, inverse)
        and nullable_codes.tolist() == [-1, inverse[5], -1]
    )


def test_vector_search_copies_queries_in_chunks():
    vectors = np.eye(50, 400)
    owners = np.arange(10_000)
    index = Candidates(
        pa.table({"id": np.arange(50), "vector": to_vector_column(vectors)}), unit=True
    )
    query_batch = pa.record_batch(
        {"owner": owners, "vector": to_vector_column(3 * vectors[owners % 50])}
    )
    with numpy_within(15):
        result = pa.Table.from_batches(index.nearest([query_batch], 1))
    assert result.to_pylist() == [
        {"owner": owner, "ids": [owner % 50], "scores": [1.0]}
        for owner in range(10_000)
    ]


def test_vector_search_releases_memory(spark, either_plan, hand_backs):
    index = build_index(spark.range(1).selectExpr("id", "array(1D, 0D) AS vector"))
    queries_df = spark.range(0, 1, numPartitions=1).selectExpr(
        "id AS owner", "array(2D, 0D) AS vector"
    )
    assert (
        collect_sorted(index.nearest(queries_df, 1)) == [(0, [0], [1.0])]
        and hand_backs.value == 1
    )


@pytest.mark.parametrize(
    ("job", "steps"),
    [
        ("cf_predict_users", 4),
    ],
)
def test_end_to_end_jobs_release_memory_after_joins_searches_and_blends(
    spark, tmp_path, hand_backs, job, steps
):
    early_clicks = [make_click(gid, "u", gid, datetime(2024, 1, 1)) for gid in "ab"]
    weekly_clicks = [
        make_click(day, "u", "a", datetime(2024, 3, day)) for day in (1, 8, 15)
    ]
    input_dir = write_tables(
        tmp_path,
        click_store=early_clicks + weekly_clicks,
        goods_info=[("a", "tea"), ("b", "tea")],
        goods_channel=[("c", "tea")],
        word_vectors=[("tea", [1.0, 3.0])],
        recommend_store=[("u", "[]")],
        store_requests=[(1, "predict", "u")],
    )
    assert JOBS[job](spark, input_dir).collect() and hand_backs.value >= steps


def test_stream_deduplication_releases_memory(spark, hand_backs):
    records_df = spark.range(0, 6, numPartitions=2).selectExpr("id % 2 AS key")
    assert (
        collect_sorted(deduplicate_stream(records_df, "key")) == [(0,), (1,)]
        and hand_backs.value == 2
    )
