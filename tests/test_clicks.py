"""Tests for click ingestion and key-value store operations. All records, including malformed ones, are synthetic."""

import json
import random
from datetime import datetime
from pathlib import Path

import pytest

from shelfrank import Inputs, TableSource
from shelfrank.operators.clicks import validate_records
from shelfrank.plans import clicks
from shelfrank.sources.published import Outputs
from shelfrank.sources.tables import read_table
from tests.helpers import (
    make_click,
    mutate_json_texts,
    recorded_plans,
    collect_sorted,
    parse_strict_json,
    write_tables,
)

# This local time falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)

CLICK_PAYLOADS = [
    '{"userkey":"u","gid":"g"}',
    '{ "gid" : 7 , "from":"feed", "userkey" : "用户😀" , "slot":null }',
    ' {"userkey":"u",\n"gid":"g"}\t',
    '{"userkey":-0,"gid":123456789012345678901234567890123456789012345}',
    '{"userkey":"true","gid":"{\\"a\\": 1.5}"}',
    '{"\\u0075serkey":"a\\tb\\\\","gid":"\\ud83d\\ude00\\/"}',
    '{"prev":{"gid":"inner","gid":1},"userkey":"u","gid":"g","list":[1.5e3,"x"]}',
    '{"userkey":"first","userkey":"second","gid":"g"}',
    '{"userkey":"u","gid":"text","gid":5}',
    '{"userkey":1,"userkey":"u","gid":5"}',
    '{"userkey":"u","prev":{"gid":"inner"}}',
    '{"userKey":"u","gid":"g"}',
    '{"userkey":"","gid":""}',
    '{"userkey":true,"gid":"g"}',
    '{"userkey":"u","gid":1.0}',
    '{"userkey":"u","gid":1e2}',
    '{"userkey":"u","gid":007}',
    '{"userkey":"u","gid":["g"]}',
    '{"userkey":"u","gid":"g","x":NaN}',
    '{"userkey":"u","gid":"g",}',
    '{"userkey":"u","gid":"g"} trailing',
    '{"userkey":"u","gid":"g"}{"userkey":"u","gid":"g"}',
    '{"userkey":"u","gid":"g"},{"last":true}]}',
    "{'userkey':'u','gid':'g'}",
    '{"userkey":"raw\ttab","gid":"g"}',
    '[{"userkey":"u","gid":"g"}]',
    '"text"',
    "{}",
    "null",
    "1",
    "",
]


def reference_parse_click(value: str) -> tuple:
    record = parse_strict_json(value, parse_int=str)
    if not isinstance(record, dict):
        return ("not_object",)
    ids = [record.get(name) for name in ("userkey", "gid")]
    for name, id_value in zip(("userkey", "gid"), ids, strict=True):
        if not isinstance(id_value, str) or not id_value:
            return (f"bad_{name}",)
    return tuple(id_value.encode(errors="replace").decode() for id_value in ids)


def test_validation_matches_strict_json_parser(spark, tmp_path):
    long_value = json.dumps({"ref": '\\"' * 20_000, "userkey": "u", "gid": "g"})
    values = [
        *CLICK_PAYLOADS,
        long_value,
        long_value[:-40],
        *mutate_json_texts(CLICK_PAYLOADS, 20_000, random.Random(1)),
    ]
    input_dir = write_tables(
        tmp_path,
        click_store=[(str(index), value) for index, value in enumerate(values)],
    )
    for row in validate_records(read_table(spark, input_dir, "click_store")).collect():
        value = values[int(row.store_key)]
        assert (
            (row.reason,) if row.reason else (row.uid, row.gid)
        ) == reference_parse_click(value), value
        assert row.store_value == (value if row.reason else None)


@pytest.fixture
def dump(tmp_path):
    records = [make_click("b", "u 1", "g", DST_GAP_TIMESTAMP)] * 3 + [
        make_click("a", "用户😀", "g"),
        make_click("c", "u 1", "g"),
    ]
    records += [
        ("click:0", None),
        ("click:1", "{"),
        ("Click:2", records[0][1]),
        ("session:1", "x"),
    ]
    calls = [
        ("get", "click:b"),
        ("get", "click:*"),
        ("get", None),
        ("get", "session:1"),
        ("GET", "click:a"),
    ]
    calls += [
        ("del", "click:b"),
        ("del", "click:b"),
        ("del", "click:0"),
        ("del", "click:*"),
        ("del", None),
    ]
    requests = [(request_id, *call) for request_id, call in enumerate(calls)]
    return write_tables(tmp_path / "in", click_store=records, store_requests=requests)


def test_ingest_quarantines_invalid_records_and_is_idempotent(spark, dump, tmp_path):
    first_run = collect_sorted(clicks.click_ingest(spark, dump, output=tmp_path))
    assert (
        collect_sorted(clicks.click_ingest(spark, dump, output=tmp_path)) == first_run
    )
    assert (
        first_run[1] == ("click:b", "u 1", "g", 1.0, DST_GAP_TIMESTAMP)
        and len(first_run) == 3
    )
    rejects = Outputs(spark, tmp_path).table("click_rejects").read()
    assert collect_sorted(rejects) == [
        ("click:0", None, "no_value"),
        ("click:1", "{", "not_object"),
    ]
    assert list(tmp_path.glob("click_rejects/*/reason=no_value"))


def test_export_writes_plain_gbk_lines(spark, dump, tmp_path):
    assert collect_sorted(clicks.click_export_text(spark, dump, output=tmp_path)) == [
        ("u 1 g", 2),
        ("用户? g", 1),
    ]
    (version,) = Outputs(spark, tmp_path).table("click_export").versions()
    written = b"".join(file.read_bytes() for file in Path(version.path).glob("part-*"))
    assert sorted(written.splitlines(keepends=True)) == [
        b"u 1 g\n",
        b"u 1 g\n",
        b"\xd3\xc3\xbb\xa7? g\n",
    ]


def test_get_matches_keys_exactly(spark, dump, either_plan):
    expected = [
        (0, "click:b", '{"userkey": "u 1", "gid": "g"}'),
        (1, "click:*", None),
        (2, None, None),
    ]
    assert collect_sorted(clicks.store_get(spark, dump)) == [
        *expected,
        (3, "session:1", "x"),
    ]


def test_delete_is_idempotent(spark, dump, tmp_path):
    assert collect_sorted(clicks.store_delete(spark, dump, output=tmp_path)) == [
        (3, 2, 5)
    ]
    updated_inputs = Inputs(
        dump, {"click_store": TableSource(f"{tmp_path}/click_store", "published")}
    )
    assert collect_sorted(
        clicks.store_delete(spark, updated_inputs, output=tmp_path)
    ) == [(3, 0, 5)]


@pytest.mark.parametrize("cap", [0, 3, 2500])
def test_capped_scan_returns_smallest_valid_keys(spark, tmp_path, either_plan, cap):
    records = [make_click(index, "u", "g") for index in range(12_000)]
    input_dir = write_tables(
        tmp_path, click_store=[*records, *records[:50], ("click:", "broken")]
    )
    actual_keys = [
        row[0]
        for row in collect_sorted(
            clicks.click_scan_capped(spark, input_dir, click_cap=cap)
        )
    ]
    assert actual_keys == sorted(record[0] for record in records)[: cap or None]


def test_values_are_parsed_before_shuffle_and_exported_without_python_udfs(spark, dump):
    with recorded_plans() as plans:
        clicks.click_export_text(spark, dump).toArrow()
    after_shuffle, before_shuffle = plans[0].split("Exchange")
    assert "regexp_replace" in before_shuffle and "regexp_replace" not in after_shuffle
    assert (
        "Python" not in "".join(plans)
        and spark.conf.get("spark.sql.legacy.javaCharsets") == "false"
    )


def test_parser_rejects_json_beyond_max_nesting_depth(spark, tmp_path):
    values = [
        (depth, '{"userkey":"u","gid":"g","x":' + "[" * depth + "]" * depth + "}")
        for depth in (900, 1100)
    ]
    input_dir = write_tables(
        tmp_path, click_store=[(f"click:{depth}", value) for depth, value in values]
    )
    assert [
        row[:2] for row in collect_sorted(clicks.click_rejects(spark, input_dir))
    ] == [("click:1100", "not_object")]
