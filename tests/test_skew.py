"""Tests for operators that mitigate data skew by spreading hot keys across tasks."""

import random
from collections import Counter

import pytest

from shelfrank.operators.joins import join_dimension, salted_join
from shelfrank.operators.ranking import tree_merge_lists, top_k, with_prefix_sum
from shelfrank.operators.staging import collect_if_small, stage, stage_as_table
from shelfrank.operators.time_windows import sums_after
from shelfrank.session import Limit
from tests.helpers import (
    configured,
    make_df,
    override_limits,
    get_physical_plan,
    collect_sorted,
)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows are duplicates with key 0, and another third have a null key."""
    return spark.range(0, 3000, 1, 12).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def dimension(spark):
    return spark.range(1000).selectExpr("id AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, dimension, how):
    assert collect_sorted(
        salted_join(facts, dimension, "key", how, 100)
    ) == collect_sorted(facts.join(dimension, "key", how))


def max_rows_per_task(facts, dimension) -> int:
    with configured(
        facts.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        key_partitions = (
            salted_join(facts, dimension, "key", "left", 100)
            .selectExpr("key", "spark_partition_id()")
            .collect()
        )
    return max(Counter(key_partitions).values())


def test_salting_spreads_identical_rows(facts, dimension):
    assert max_rows_per_task(facts, dimension) < 600


def test_salting_spreads_hot_key_from_single_partition(spark, dimension):
    struct_expr = "named_struct('odd.name', id, 'tags', map('a', 1), 'twice', 1, 'Twice', 2) AS row"
    assert (
        max_rows_per_task(
            spark.range(0, 3000, 1, 1).selectExpr("0L AS key", struct_expr), dimension
        )
        < 1500
    )


def test_only_tables_within_size_limit_are_broadcast_or_collected(spark, dimension):
    df = spark.range(10).toDF("key")
    assert "BroadcastHashJoin" in get_physical_plan(
        join_dimension(df, dimension, "key")
    )
    assert len(collect_if_small(stage(dimension))) == 1000
    with override_limits(spark, {Limit.BROADCAST_BYTES: 15_000}):
        assert "Broadcast" not in get_physical_plan(
            join_dimension(df, dimension, "key")
        )
        assert collect_if_small(stage(dimension)) is None
        assert (
            collect_if_small(stage(spark.range(1).selectExpr("repeat('wide', 9999)")))
            is None
        )


@pytest.mark.parametrize("staging", [stage, stage_as_table])
def test_staging_reports_row_count_size_and_metrics(dimension, staging):
    staged = staging(dimension, top="max(value)")
    empty = staging(dimension.filter("key < 0"), top="max(value)")
    assert (staged.rows, staged.bytes, staged.measures, staged.frame.count()) == (
        1000,
        16_000,
        {"top": 1998},
        1000,
    )
    assert (empty.rows, empty.bytes, empty.measures, empty.frame.count()) == (
        0,
        0,
        {"top": 0},
        0,
    )


def test_top_k_limits_groups_before_shuffle(dimension):
    assert "row_number(), 2, Partial" in get_physical_plan(
        top_k(dimension, ["key % 2"], "value", 2)
    )


def test_prefix_sum_continues_across_range_partitions(spark):
    df = spark.range(400).selectExpr(
        "IF(id < 300, 'hot', string(id % 7)) AS name", "id", "id % 5 AS amount"
    )
    expected_df = df.selectExpr(
        "*", "sum(amount) OVER (PARTITION BY name ORDER BY id) - amount"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert collect_sorted(
            with_prefix_sum(df, "name", ["id"], "amount")
        ) == collect_sorted(expected_df)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_tree_merge_combines_many_partial_lists(spark):
    lists_df = spark.range(5000).selectExpr(
        "0 AS owner", "id AS part", "array(id % 9) AS ids", "array(id / 1) AS scores"
    )
    assert collect_sorted(tree_merge_lists(lists_df, 5000, 2)) == [
        (0, [4, 3], [4999, 4998])
    ]


def test_sums_after_requests_match_a_range_join(spark, either_plan):
    rng, window_seconds = random.Random(1), 3

    def generate_events(count: int) -> list[tuple]:
        timestamps = [
            rng.randrange(-8, 8) * 1_000_000 + rng.choice([0, 0, 1, 999_999])
            for _ in range(count)
        ]
        return [
            (i, rng.choice(["guest", "guest", "u"]), timestamp)
            for i, timestamp in enumerate(timestamps)
        ]

    requests = generate_events(80)
    events = generate_events(200)
    result_df = sums_after(
        make_df(spark, requests, "request bigint, uid string, micros bigint"),
        make_df(spark, events, "amount bigint, uid string, micros bigint"),
        ["amount"],
        window_seconds,
    )
    sums = {row.request: row.amount for row in result_df.collect()}
    for request, uid, start in requests:
        assert sums.get(request, 0) == sum(
            n
            for n, u, t in events
            if u == uid and 0 <= t - start < window_seconds * 1_000_000
        )
