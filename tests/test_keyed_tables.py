"""Lookups and updates on a large table must scale with the keys requested. All keys and values are synthetic."""

import pytest

from shelfrank.operators import key_value
from shelfrank.operators.joins import filter_by_keys
from shelfrank.operators.staging import stage
from shelfrank.session import Limit
from shelfrank.sources.keyed import KeyedTable, read_published
from shelfrank.sources.published import MAX_CHANGE_SETS
from shelfrank.sources.tables import read_table
from tests.helpers import (
    configured,
    make_df,
    override_limits,
    measured_work,
    get_physical_plan,
    collect_sorted,
)

SCHEMA = "store_key string, store_value string"
ROWS = 40_000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def make_large_df(spark):
    return spark.range(ROWS).selectExpr(
        "'key' || id AS store_key", "sha2(string(id), 512) AS store_value"
    )


def stage_keys(spark, keys):
    return stage(make_df(spark, [(key,) for key in keys], "store_key string"))


def stage_changes(spark, changes: dict):
    rows = [(key, value, value is None) for key, value in changes.items()]
    return stage(make_df(spark, rows, f"{SCHEMA}, removed boolean"))


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(spark, tmp_path / "it's large", SCHEMA, "store_key")
    with override_limits(spark, {Limit.ROW_GROUP_BYTES: 16 << 10}):
        table.replace(make_large_df(spark), expected_bytes=4 << 20)
    assert not spark.catalog.listTables()
    return table


@pytest.mark.parametrize("count", [3, 30])
def test_point_lookups_skip_most_row_groups(spark, table, count):
    keys = stage_keys(
        spark,
        [
            *(f"key{n * 1237}" for n in range(count)),
            *(f"key{n}-absent" for n in range(count)),
        ],
    )
    with measured_work(spark) as metrics:
        assert len(table.look_up(keys).collect()) == count
    assert metrics["rows_read"] < 200 * count


def test_delete_reads_few_rows_and_writes_only_tombstones(spark, table):
    keys = stage_keys(spark, ["key1", "key30000", "absent"])
    with measured_work(spark) as metrics:
        assert table.remove(keys) == 2
    assert metrics["rows_written"] == 2 and metrics["rows_read"] < ROWS / 50
    assert (
        table.remove(keys) == 0
        and len(table.versions()) == 2
        and table.read().count() == ROWS - 2
    )


def test_base_table_is_not_shuffled_when_broadcast_is_disabled(spark, table):
    table.change(stage_changes(spark, {"key1": "new", "key2": None, "added": "new"}))
    keys = stage_keys(spark, [f"key{n}" for n in range(50)])
    with override_limits(spark, {Limit.BROADCAST_BYTES: 0}), configured(
        spark, NO_BROADCAST_CONF
    ), measured_work(spark) as metrics:
        for df, expected_count in (
            (table.look_up(keys), 49),
            (table.read(), ROWS),
            (table.read(without=keys), ROWS - 49),
        ):
            assert (
                "Bucketed: true" in get_physical_plan(df)
                and len(df.toArrow()) == expected_count
            )
    assert metrics["rows_shuffled"] < 300


def test_minor_compaction_skips_base_and_preserves_deletes(spark, table, tmp_path):
    (base,) = table.versions()
    for i in range(MAX_CHANGE_SETS + 1):
        table.change(stage_changes(spark, {f"key{i}": None, "counter": str(i)}))
        table.tidy()
    assert table.versions()[0] == base and len(table.versions()) < 4

    keys = stage_keys(spark, ["key0", "counter"])
    expected = [("counter", str(MAX_CHANGE_SETS))]
    assert collect_sorted(table.look_up(keys)) == expected
    assert (
        read_published(spark, tmp_path / "it's large").count() == ROWS - MAX_CHANGE_SETS
    )
    table.compact()
    assert (
        len(table.versions()) == 1 and collect_sorted(table.look_up(keys)) == expected
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {Limit.LOOKUP_KEYS: 0}, {Limit.BROADCAST_BYTES: 64}],
    ids=["list", "join", "bloom"],
)
def test_filter_by_keys_matches_exactly_with_every_strategy(spark, sizes):
    keys = [
        "it's",
        "back\\slash",
        "\\u0041",
        "${env:HOME}",
        "*",
        "",
        " a",
        "line\nbreak",
        "😀",
        "\0",
    ]
    df = make_df(
        spark, [(key,) for key in [*keys, "A", "a", "its", None]], "store_key string"
    )
    invalid_utf8_df = spark.sql("SELECT string(X'FF') AS store_key")
    with override_limits(spark, sizes):
        matched_df = filter_by_keys(
            df.union(invalid_utf8_df),
            stage(stage_keys(spark, keys).frame.union(invalid_utf8_df)),
            "store_key",
        )
        assert sorted(row.store_key for row in matched_df.collect()) == sorted(
            [*keys, "�"]
        )


def test_deduplication_shuffles_keys_but_few_values(spark):
    dump_df = make_large_df(spark).union(
        make_large_df(spark).filter("endswith(store_key, '00')")
    )
    keys = stage_keys(spark, ["key5", "key100"])
    with measured_work(spark) as metrics:
        result = key_value.deduplicate_and_delete_keys(dump_df, keys).toArrow()
    with measured_work(spark) as baseline_metrics:
        dump_df.distinct().toArrow()
    assert len(result) == len(result["store_key"].unique()) == ROWS - 2
    assert metrics["bytes_shuffled"] < baseline_metrics["bytes_shuffled"] / 6


def test_deduplication_avoids_shuffling_values_when_duplicates_exceed_filter_capacity(
    spark, tmp_path
):
    df = make_large_df(spark).selectExpr(
        "*", "CAST(NULL AS timestamp_ntz) AS event_time"
    )
    duplicates_df = df.filter("endswith(store_key, '00')")
    df.union(duplicates_df).repartition(12).write.parquet(
        str(tmp_path / "click_store.parquet")
    )
    dump_df = read_table(spark, tmp_path, "click_store", checked=True)
    keys = stage_keys(spark, ["key5", "key100", "absent"])
    expected = collect_sorted(df.filter("store_key NOT IN ('key5', 'key100')"))
    staged_df = stage(dump_df).frame
    with override_limits(spark, {Limit.BROADCAST_BYTES: 256}):
        with measured_work(spark) as chunked_metrics:
            assert (
                collect_sorted(key_value.deduplicate_and_delete_keys(dump_df, keys))
                == expected
            )
        with measured_work(spark) as unchunked_metrics:
            assert (
                collect_sorted(key_value.deduplicate_and_delete_keys(staged_df, keys))
                == expected
            )
    with measured_work(spark) as baseline_metrics:
        dump_df.distinct().toArrow()
    assert (
        chunked_metrics["bytes_shuffled"]
        < baseline_metrics["bytes_shuffled"] / 6
        < unchunked_metrics["bytes_shuffled"]
    )
    assert chunked_metrics["rows_read"] < 5 * ROWS


@pytest.mark.parametrize("scans", [1, 2])
def test_deleting_missing_keys_above_broadcast_limit_is_noop(spark, tmp_path, scans):
    df = make_df(spark, [("a", None), ("b", ""), ("", "c")], SCHEMA)
    df.repartition(3).write.parquet(str(tmp_path / "dump"))
    dump_df = spark.read.parquet(str(tmp_path / "dump"))
    with override_limits(spark, {Limit.BROADCAST_BYTES: 0}):
        result_df = key_value.deduplicate_and_delete_keys(
            dump_df if scans == 1 else dump_df.union(dump_df), stage_keys(spark, "wxyz")
        )
        assert collect_sorted(result_df) == collect_sorted(df)
