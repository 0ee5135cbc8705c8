"""End-to-end pipeline tests with one injected case per stage. All texts and addresses are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from shelfrank.llm.pieces import decode_pieces
from tests.helpers import make_df
from tests.llm.corpus import (
    CORPUS_SCHEMA,
    EDGE_CASE_ROWS,
    random_text,
    with_conflicting_columns,
)

LEAKED_TEXT = random_text("leak", 30)
CONFLICTING_COLUMNS = (
    "score",
    "lang_pred",
    "key",
    "row",
    "fingerprint",
    "n_hit",
    "masked",
    "piece_ids",
)


def write_corpus(spark, output_dir, rows: list[tuple]) -> str:
    with_conflicting_columns(
        make_df(spark, rows, CORPUS_SCHEMA), *CONFLICTING_COLUMNS
    ).write.parquet(f"{output_dir}/documents.parquet")
    make_df(spark, [(1, LEAKED_TEXT)], "item_id bigint, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_rows = [
        (n, random_text(n, 80, lang), lang, "web")
        for n, lang in enumerate(["en", "de", "fr", "es"] * 10)
    ]
    clean_rows += [
        (50, random_text("long", 30_000), "en", None),
        (None, random_text("unnamed", 80), None, None),
    ]
    pii_template = random_text("private", 40) + " {} " + random_text("rest", 40)
    dirty_rows = [
        (60, None),
        (61, ""),
        (62, "12 34"),
        clean_rows[0],
        (63, clean_rows[1][1]),
        (64, clean_rows[-2][1] + " more"),
    ]
    dirty_rows += [
        (65, f"{random_text('host', 100)} {LEAKED_TEXT}"),
        (66, pii_template.format("sam@example.org")),
    ]
    result_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, clean_rows + dirty_rows)
    )

    rows = decode_pieces(result_df.withColumnRenamed("text", "kept_text")).collect()
    expected = [
        (*row, len(row[1]))
        for row in [*clean_rows, (66, pii_template.format("[EMAIL]"), None, None)]
    ]
    assert sorted((tuple(row[:5]) for row in rows), key=repr) == sorted(
        expected, key=repr
    )
    assert all(
        row.text == row.kept_text
        and row.round_trip
        and row.n_pieces == len(row.piece_ids)
        for row in rows
    )
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS[:-1]} == {"extra"}


# The doc_ids of the edge-case rows that each stage is expected to drop.
EXPECTED_DROPPED_IDS = {
    "language_id": [900, 901, 902, None],
    "simhash_near_dedup": [901, 902, None, 905],
    "benchmark_decontamination": [],
    "pii": [],
    "sentencepiece": [],
}


@pytest.mark.parametrize(("name", "apply_stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, apply_stage
):
    edge_case_df = make_df(spark, EDGE_CASE_ROWS, CORPUS_SCHEMA).drop("n_chars")
    output_rows = (
        apply_stage(spark, edge_case_df, write_corpus(spark, tmp_path, []))
        .select("doc_id", "text")
        .collect()
    )
    assert not Counter(map(tuple, output_rows)) - Counter(EDGE_CASE_ROWS)
    assert Counter(row[0] for row in EDGE_CASE_ROWS) - Counter(
        row.doc_id for row in output_rows
    ) == Counter(EXPECTED_DROPPED_IDS[name])


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
