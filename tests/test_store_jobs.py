"""Tests for store runs, change history, rollback, request replay and click archiving. All data is synthetic."""

import json
from datetime import datetime

import pytest

from shelfrank import cli
from shelfrank.plans.key_value import click_archive_job, store_replay_job
from shelfrank.plans.serving import recommend_store_changes_job
from shelfrank.plans.steps import open_serving_store, get_serving_store
from shelfrank.sources.keyed import read_published
from shelfrank.sources.published import Outputs
from tests.helpers import (
    make_click,
    collect_sorted,
    stopping_before_publishing,
    write_tables,
)

INITIAL_ROWS = [("kept", "k"), ("u", "old")]
BATCH_ROWS = [
    ("u", "third", 3),
    ("u", "old", 1),
    ("new", "", 1),
    ("u", "third", 3),
    ("U ", "[", 3),
]
EXPECTED_HISTORY = [
    (1, "new", "", None, True),
    (1, "u", "old", "old", False),
    (3, "U ", "[", None, True),
    (3, "u", "third", "old", True),
]


def read_store_values(store) -> dict:
    return {uid: value for uid, value, _ in store.read().collect()}


def read_latest_report(output_dir, table: str) -> dict:
    return json.loads(max(output_dir.glob(f"{table}/*/report.json")).read_text())


def test_runs_are_recoverable_idempotent_and_reversible(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", recommend_store=INITIAL_ROWS, recommend_batches=BATCH_ROWS
    )
    first_run_dir = write_tables(
        tmp_path / "first",
        recommend_store=INITIAL_ROWS,
        recommend_batches=BATCH_ROWS[1:3],
    )
    store = get_serving_store(Outputs(spark, tmp_path))
    recommend_store_changes_job(spark, first_run_dir, output=tmp_path)
    with stopping_before_publishing("recommend_store"):
        recommend_store_changes_job(spark, input_dir, output=tmp_path)
    assert (
        read_store_values(store) == dict(INITIAL_ROWS, new="")
        and store.run_history().count() == 2
    )

    assert (
        collect_sorted(recommend_store_changes_job(spark, input_dir, output=tmp_path))
        == EXPECTED_HISTORY
    )
    files_before_rerun = sorted(tmp_path.rglob("*"))
    assert (
        collect_sorted(recommend_store_changes_job(spark, input_dir, output=tmp_path))
        == EXPECTED_HISTORY
    )
    assert sorted(tmp_path.rglob("*")) == files_before_rerun

    cli.main(["compact", "--output", str(tmp_path)])
    assert not [
        path
        for path in Outputs(spark, tmp_path).superseded()
        if path.endswith(tuple(store.note()["history"]))
    ]
    cli.main(["undo", "--output", str(tmp_path)])
    assert collect_sorted(store.run_history()) == [
        (*row[:4], True) for row in EXPECTED_HISTORY[:2]
    ]
    assert (store.undo(), store.undo()) == (1, None)
    assert (
        collect_sorted(store.read()) == [(*row, None) for row in INITIAL_ROWS]
        and collect_sorted(store.run_history()) == []
    )


def test_replayed_requests_see_earlier_deletes_within_and_across_runs(spark, tmp_path):
    snapshot = [("a", "1"), ("a", "1"), ("A", None), ("b", "2")]
    operations = [("get", "a"), ("del", "a")] * 2 + [
        ("get", "A"),
        ("del", "*"),
        ("del", None),
        ("del", "A"),
    ]
    requests = [(seq, *operation) for seq, operation in enumerate(operations)]
    responses = [
        (True, "1"),
        (True, None),
        *[(False, None)] * 2,
        (True, None),
        *[(False, None)] * 2,
        (True, None),
    ]
    expected = [
        request + response
        for request, response in zip(requests, responses, strict=True)
    ]
    full_dir = write_tables(
        tmp_path / "whole",
        click_store=snapshot,
        store_requests=[*requests[::-1], (9, "predict", "b")],
    )
    assert (
        collect_sorted(store_replay_job(spark, full_dir, output=tmp_path)) == expected
    )
    assert read_latest_report(tmp_path, "store_replay_report")["keys_removed"] == 2

    first_dir = write_tables(
        tmp_path / "first", click_store=snapshot, store_requests=requests[:2]
    )
    no_snapshot_dir = write_tables(tmp_path / "second", store_requests=requests[2:])
    results = [
        collect_sorted(store_replay_job(spark, path, store=f"{tmp_path}/other"))
        for path in (first_dir, no_snapshot_dir)
    ]
    assert results == [expected[:2], expected[2:]]
    for name in ("key_value_store", "other"):
        assert collect_sorted(read_published(spark, f"{tmp_path}/{name}")) == [
            ("b", "2", None)
        ]


def test_click_archiving_is_exactly_once_and_append_only_across_failures(
    spark, tmp_path
):
    click_times = {"old": (1, 0), "edge": (6, 23), "young": (7, 0), "latest": (20, 0)}
    snapshot = [
        make_click(name, "u", "g", datetime(2024, 3, *day_hour))
        for name, day_hour in click_times.items()
    ] * 2
    snapshot += [
        make_click("timeless", "u", "g"),
        ("click:bad", "{", datetime(2024, 5, 1)),
    ]
    snapshot += [("cart:1", "{}", datetime(2024, 1, 1))]
    input_dir = write_tables(tmp_path / "in", click_store=snapshot)

    def run_archive_job(**job_kwargs) -> tuple[list[str], int]:
        rows = collect_sorted(
            click_archive_job(spark, input_dir, output=tmp_path, **job_kwargs)
        )
        assert [(key, *rest) for key, _, *rest in rows] == sorted(set(snapshot))
        keys_moved = read_latest_report(tmp_path, "click_archive_report")["keys_moved"]
        return [
            key.removeprefix("click:")
            for key, location, *_ in rows
            if location == "archive"
        ], keys_moved

    assert run_archive_job(days_kept=30) == ([], 0)
    for table in ("click_archive", "key_value_store"):
        with stopping_before_publishing(table):
            click_archive_job(spark, input_dir, output=tmp_path)
    assert run_archive_job() == (["edge", "old"], 2)
    assert run_archive_job() == (["edge", "old"], 0)
    assert run_archive_job(days_kept=1) == (["edge", "old", "young"], 1)
    assert {day.name for day in tmp_path.glob("click_archive/*/part=*")} == {
        f"part=2024030{day}" for day in (1, 6, 7)
    }
