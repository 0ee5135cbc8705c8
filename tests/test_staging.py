"""Small tables are collected without staging; tables over the broadcast limit are staged instead."""

import pytest

from shelfrank.operators import staging
from shelfrank.operators.staging import Staged, collect_or_stage
from shelfrank.plans.steps import load_matcher
from shelfrank.session import Limit
from tests.helpers import override_limits


def make_text_df(spark, num_rows: int, first_length: int):
    return spark.range(num_rows).selectExpr(
        "id", f"IF(id = 1, NULL, repeat('x', IF(id = 0, {first_length}, 1))) AS text"
    )


@pytest.mark.parametrize(
    ("rows", "first_length"), [(0, 1), (99, 1), (100, 1), (300, 1), (5, 5000)]
)
def test_table_within_limit_is_fully_collected_regardless_of_shape(
    spark, rows, first_length
):
    df = make_text_df(spark, rows, first_length)
    with override_limits(spark, {Limit.BROADCAST_BYTES: 10_000}):
        collected = collect_or_stage(df, row_bytes=100)
    assert collected.sort_by("id").to_pylist() == df.toArrow().to_pylist()


@pytest.mark.parametrize(("rows", "first_length"), [(1000, 1), (5, 50_000)])
def test_table_over_limit_is_staged_with_metrics(spark, rows, first_length):
    with override_limits(spark, {Limit.BROADCAST_BYTES: 10_000}):
        staged = collect_or_stage(
            make_text_df(spark, rows, first_length),
            row_bytes=100,
            longest="max(length(text))",
        )
    assert isinstance(staged, Staged) and (staged.rows, staged.measures["longest"]) == (
        rows,
        first_length,
    )


def test_load_matcher_does_not_checkpoint_small_inputs(
    spark, sample_tables, monkeypatch
):
    monkeypatch.setattr(
        staging, "enable_checkpoints", lambda _: pytest.fail("a small table was stored")
    )
    assert len(load_matcher(spark, sample_tables).channel.candidates.value) > 100
