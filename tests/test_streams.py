"""Streams must produce the same result regardless of micro-batch boundaries, failures and restarts."""

import pytest

from shelfrank import Inputs, Params, TableSource
from shelfrank.streaming.clicks import stream_click_ingest
from shelfrank.streaming.collaborative import stream_item_cosine, stream_user_history
from tests.helpers import add_input_file, make_click, collect_sorted, write_tables

# Stream name -> (input tables, output table whose publish is interrupted by a simulated failure).
STREAMS = {
    "stream_click_ingest": (["click_store"], None),
    "stream_goods_hourly_clicks": (["click_store"], "hourly_clicks"),
    "stream_user_history": (["user_prefs"], "user_histories"),
    "stream_item_cosine": (["click_store"], "pair_users"),
    "stream_store_upsert": (["recommend_batches"], "recommend_store"),
    "stream_content_recommendations": (["click_store"], "live_store"),
    "stream_goods_matches": (["goods_info"], "live_matches"),
    "stream_request_clicks": (["click_store", "store_requests"], "request_outcomes"),
}


def remove_last_commit(output_dir) -> None:
    """Delete each checkpoint's latest commit to simulate a failure after the last batch was written."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        for file in [
            *commits_dir.glob(f"{last_commit.name}*"),
            *commits_dir.glob(f".{last_commit.name}.*"),
        ]:
            file.unlink()


def test_stream_supports_custom_format_and_column_mapping(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text(
        "customer,gid,score,event_time\nu,b,2,\nu,a,1.5,\nu,c,0,\n"
    )
    ratings = TableSource(
        str(tmp_path / "ratings.csv"), "csv", {"header": "true"}, {"uid": "customer"}
    )
    assert collect_sorted(
        stream_user_history(spark, Inputs(tables={"user_prefs": ratings}))
    ) == [("u", 2, True, ["a", "b"])]


def test_users_contribute_to_similarities_only_while_within_preference_limits(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path / "in", click_store=[make_click(1, "u", "a"), make_click(2, "u", "b")]
    )

    def append_and_run(*records):
        add_input_file(input_dir, "click_store", list(records))
        return collect_sorted(
            stream_item_cosine(
                spark,
                input_dir,
                output=tmp_path,
                params=Params(min_prefs=3, max_prefs=3),
            )
        )

    assert append_and_run(make_click(2, "u", "b")) == []
    assert append_and_run(make_click(3, "u", "a")) == [("a", "b", 1, 0.707107)]
    assert append_and_run(make_click(4, "u", "c")) == []
