"""Test that per-task Python worker memory stays bounded as the input grows. All lists and titles are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from shelfrank.functions.arrays import to_vector_column
from shelfrank.functions.sparse import Rule, blend_block
from shelfrank.operators import blending
from shelfrank.plans.steps import load_encoder, read_titles
from shelfrank.session import Limit
from tests.helpers import (
    override_limits,
    numpy_within,
    get_physical_plan,
    collect_sorted,
    write_tables,
)


@pytest.mark.parametrize("count", [30_000, 60_000])
def test_block_is_capped_near_one_million_entries_regardless_of_input_size(
    spark, monkeypatch, count
):
    def checked_blend_block(terms, lists, *args):
        if (num_entries := len(pc.list_flatten(lists["ids"]))) > 1_200_000:
            raise MemoryError(f"{num_entries} entries in one block")
        return blend_block(terms, lists, *args)

    monkeypatch.setattr(blending, "blend_block", checked_blend_block)
    ids_df = spark.range(count)
    lists = ids_df.selectExpr(
        "id AS owner",
        "sequence(id, id + 199) AS ids",
        "array_repeat(1D, 200) AS scores",
    )
    terms = blending.Terms(
        ids_df.selectExpr("id DIV 2 AS owner", "id AS via", "1D AS weight"), count, 2
    )
    top_k_df = blending.blend(terms, blending.stage_lists(lists), Rule(limit=1))
    assert (
        top_k_df.filter("ids = array(2 * owner + 1) AND scores = array(2D)").count()
        == count // 2
    )


def enforce_block_size_limit(monkeypatch, max_entries: int) -> None:
    def checked_blend_block(terms, lists, *args):
        if (num_entries := len(pc.list_flatten(lists["ids"]))) > max_entries:
            raise MemoryError(f"{num_entries} entries in one block")
        return blend_block(terms, lists, *args)

    monkeypatch.setattr(blending, "blend_block", checked_blend_block)


def test_block_size_is_bounded_when_only_longest_lists_are_referenced(
    spark, monkeypatch
):
    enforce_block_size_limit(monkeypatch, 5000 + 2 * 200)
    lists = spark.range(20_000).selectExpr(
        "id AS owner", "sequence(id, id + IF(id < 1000, 99, 0)) AS ids"
    )
    lists = blending.stage_lists(
        lists.selectExpr("*", "array_repeat(1D, size(ids)) AS scores")
    )
    terms = spark.range(1000).selectExpr(
        "id DIV 2 AS owner", "id AS via", "1D AS weight"
    )
    with override_limits(spark, {Limit.WORKING_CELLS: 5000}):
        top_k_df = blending.blend(blending.Terms(terms, 1000, 2), lists, Rule(limit=1))
        empty_df = blending.blend(
            blending.Terms(terms.filter("via < 0"), 1000, 2), lists, Rule(limit=1)
        )
    assert collect_sorted(top_k_df) == [
        (owner, [2 * owner + 1], [2.0]) for owner in range(500)
    ]
    assert collect_sorted(empty_df) == []


def test_block_size_is_bounded_when_shared_account_clicks_every_item(
    spark, monkeypatch
):
    enforce_block_size_limit(monkeypatch, 3 * 5000)
    lists = spark.range(2000).selectExpr("id AS owner", "sequence(id, id + 29) AS ids")
    lists = blending.stage_lists(
        lists.selectExpr("*", "array_repeat(double(owner), 30) AS scores")
    )
    terms = spark.range(2000).selectExpr(
        "explode(array(-1L, id)) AS owner", "id AS via", "1D AS weight"
    )
    with override_limits(spark, {Limit.WORKING_CELLS: 5000}):
        top_k_df = blending.blend(
            blending.Terms(terms, 4000, 2000), lists, Rule(limit=1), "max"
        )
    assert collect_sorted(top_k_df) == [
        (-1, [1999], [1999.0]),
        *((user, [user], [user]) for user in range(2000)),
    ]


def test_titles_are_tokenized_and_embedded_in_one_python_worker(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, goods_info=[("a", "tea cup")], word_vectors=[("tea", [1.0, 3.0])]
    )
    queries = load_encoder(spark, input_dir).queries(read_titles(spark, input_dir))
    assert get_physical_plan(queries).count(") ArrowEvalPython") == 1
    assert collect_sorted(queries) == [("a", [0.5, 1.5])]


def test_blend_block_holds_one_copy_of_retained_entries():
    owners = np.arange(30_000)
    ids = owners[:, None] % 2000 + np.arange(30)
    expected = pa.table(
        {
            "owner": owners,
            "ids": to_vector_column(ids),
            "scores": to_vector_column(-1.0 * ids),
        }
    )
    terms = pa.table({"owner": owners, "via": owners, "weight": np.ones(len(owners))})
    with numpy_within(25):
        actual = blend_block(
            terms,
            expected.rename_columns({"owner": "name"}),
            "max",
            Rule(limit=30),
            expected.schema,
        )
    assert actual.equals(expected)


@pytest.mark.parametrize("users", [2000, 6000])
def test_block_output_is_bounded_for_many_single_seed_users(spark, monkeypatch, users):
    def checked_blend_block(*args):
        result = blend_block(*args)
        if (num_entries := len(pc.list_flatten(result["ids"]))) > 1.5 * 15_000:
            raise MemoryError(f"{num_entries} cells from one block")
        return result

    monkeypatch.setattr(blending, "blend_block", checked_blend_block)
    lists = spark.range(10).selectExpr(
        "id AS owner", "sequence(id, id + 29) AS ids", "array_repeat(1D, 30) AS scores"
    )
    terms = blending.Terms(
        spark.range(users).selectExpr("id AS owner", "id % 10 AS via", "1D AS weight"),
        users,
        1,
    )
    with override_limits(spark, {Limit.WORKING_CELLS: 15_000}):
        top_k_df = blending.blend(
            terms, blending.stage_lists(lists), Rule(limit=30), "max"
        )
    assert collect_sorted(top_k_df) == [
        (user, list(range(user % 10, user % 10 + 30)), [1.0] * 30)
        for user in range(users)
    ]
