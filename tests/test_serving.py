"""Tests for the serving store. All payloads, including malformed ones, are synthetic."""

import json
import random
from shelfrank.plans.serving import (
    recommend_store_flatten,
    recommend_store_prune,
    recommend_store_upsert,
)
from shelfrank.plans.steps import get_serving_store
from shelfrank.sources.published import Outputs
from tests.helpers import (
    mutate_json_texts,
    get_physical_plan,
    collect_sorted,
    parse_strict_json,
    write_tables,
)

JSON_PAYLOADS = [
    '[{"gid":"a","score":0.5},{"gid":"b","score":1}]',
    ' [ {"score" : -2.5E-3, "gid" : " a\\u00e9\\"", "why":{"gid":"x"}} , {"gid":"a"} ] ',
    '[null,7,"{\\"gid\\":\\"a\\"}",[{"gid":"a"}],{"gid":1},{"gid":"","score":"1"},{"gid":"a","score":true}]',
    '[{"gid":"a","gid":"b","score":null}]',
    '[{"gid":"a","score":0.5}] trailing',
    '[{"gid":"a"}],["last"]]}',
    '[{"gid":"a","score":NaN}]',
    '{"gid":"a","score":0.5}',
    "[]",
    "null",
    "",
]


def reference_flatten(uid: str, payload: str) -> list[tuple]:
    elements = parse_strict_json(payload, parse_int=float)
    return [
        (
            uid,
            rank,
            element["gid"],
            (
                round(element["score"], 6)
                if isinstance(element.get("score"), float)
                else None
            ),
        )
        for rank, element in enumerate(
            elements if isinstance(elements, list) else [], 1
        )
        if isinstance(element, dict) and isinstance(element.get("gid"), str)
    ]


def test_flatten_matches_strict_json_parser(spark, tmp_path):
    payloads = dict.fromkeys(
        [*JSON_PAYLOADS, *mutate_json_texts(JSON_PAYLOADS, 10_000, random.Random(1))]
    )
    input_dir = write_tables(
        tmp_path, recommend_store=[(payload, payload) for payload in payloads]
    )
    expected = {
        row for payload in payloads for row in reference_flatten(payload, payload)
    }
    assert set(collect_sorted(recommend_store_flatten(spark, input_dir))) == expected


def test_upsert_preserves_unmatched_rows_and_ignores_stale_runs(spark, tmp_path):
    batches = [
        ("u2", "newer", 5),
        ("u2", "older", 4),
        ("u2", "newer", 5),
        ("u3", "", 1),
    ]
    initial_dir = write_tables(
        tmp_path / "a",
        recommend_store=[("u1", "x"), ("u2", "y")],
        recommend_batches=batches,
    )
    expected = [
        ("u1", "x", None, "kept"),
        ("u2", "newer", 5, "replaced"),
        ("u3", "", 1, "inserted"),
    ]
    assert (
        collect_sorted(recommend_store_upsert(spark, initial_dir, output=tmp_path))
        == expected
    )

    late_dir = write_tables(
        tmp_path / "b", recommend_batches=[("u2", "older", 4), ("u3", "", 1)]
    )
    rerun_rows = collect_sorted(
        recommend_store_upsert(spark, late_dir, output=tmp_path)
    )
    assert [row[:3] for row in rerun_rows] == [row[:3] for row in expected]


def test_pruning_rewrites_only_arrays_and_is_idempotent(spark, tmp_path, either_plan):
    store = {
        "mixed": '[{"gid":"gone","score":1}, null, {"gid":"a\\"","score":0.5,"note":"x"}, {"gid":"a\\""}]',
        "emptied": '[{"gid":"gone"}]',
        "broken": '[{"gid":"gone"',
    }
    input_dir = write_tables(
        tmp_path / "in",
        recommend_store=list(store.items()),
        goods_channel=[('a"', "t")] * 2,
    )
    expected = store | {
        "mixed": '[{"gid":"a\\"","score":0.5,"note":"x"},{"gid":"a\\""}]',
        "emptied": "[]",
    }
    for _ in range(2):
        result_df = recommend_store_prune(spark, input_dir, output=tmp_path)
        assert collect_sorted(result_df) == [
            ("mixed", 1, 'a"', 0.5),
            ("mixed", 2, 'a"', None),
        ]
        assert {
            uid: payload
            for uid, payload, _ in get_serving_store(Outputs(spark, tmp_path))
            .read()
            .collect()
        } == expected


def test_pruning_preserves_numeric_literals(spark, tmp_path):
    payload = '[{"gid":"a","score":1e999},{"gid":"a","score":0.10000000000000000001,"seen":[-0,12E+3]}]'
    input_dir = write_tables(
        tmp_path / "in", recommend_store=[("u", payload)], goods_channel=[("a", "t")]
    )
    pruned_df = recommend_store_prune(spark, input_dir, output=tmp_path)
    assert collect_sorted(pruned_df) == [
        ("u", 1, "a", float("inf")),
        ("u", 2, "a", 0.1),
    ]
    assert (
        get_serving_store(Outputs(spark, tmp_path)).read().first().recommendations
        == payload
    )
    assert "Exchange" not in get_physical_plan(
        recommend_store_flatten(spark, input_dir)
    )
