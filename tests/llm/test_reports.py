"""Test reports on the sample corpus against their SQL definitions, if any, or by held-out accuracy or round trip."""

import hashlib
import zlib

import duckdb
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from shelfrank.llm import queries
from shelfrank.llm.definitions import load_sql_definitions
from shelfrank.llm.frames import read_tokenizer_file
from shelfrank.llm.pieces import DEFAULT_MODEL
from tests.helpers import assert_df_equal
from tests.llm.test_packing import (
    best_fit_decreasing,
    validate_and_count_sequences,
    reference_pieces,
)
from tests.llm.test_pii import reference_spans
from tests.llm.test_simhash import reference_fingerprint, reference_groups


@pytest.fixture(scope="module")
def db(sample_tables):
    connection = duckdb.connect(config={"temp_directory": ""})
    for table in ("documents", "labels", "benchmark", "pages"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_tables}/{table}.parquet'"
        )
    return connection


@pytest.fixture
def beside_documents(spark, sample_tables, db):
    def join_report(report):
        labelled_pdf = db.sql("FROM documents LEFT JOIN labels USING (doc_id)").df()
        return labelled_pdf.merge(
            report(spark, sample_tables).toArrow().to_pandas(),
            on="doc_id",
            how="outer",
            validate="1:1",
        )

    return join_report


@pytest.mark.parametrize("report", load_sql_definitions())
def test_reports_match_sql_definitions(spark, sample_tables, db, report):
    assert_df_equal(
        report(spark, sample_tables), pa.table(db.sql(load_sql_definitions()[report]))
    )


def test_held_out_language_accuracy(beside_documents):
    pdf = beside_documents(queries.language_predictions).query("held_out")
    assert (
        len(pdf) > 100
        and (pdf.lang == pdf.lang_pred).mean() >= 0.98
        and pdf.score.between(0, 1).all()
    )


def test_held_out_toxicity_accuracy_and_recall(beside_documents):
    pdf = (
        beside_documents(queries.toxicity_scores)
        .query("held_out")
        .dropna(subset="toxic")
    )
    assert (pdf.toxic == pdf.predicted).mean() >= 0.93 and pdf.predicted[
        pdf.toxic == 1
    ].mean() >= 0.6


def test_piece_ids_match_sentencepiece(beside_documents):
    pdf = beside_documents(queries.piece_encodings)
    processor = SentencePieceProcessor(
        model_proto=read_tokenizer_file(None, DEFAULT_MODEL)
    )
    assert (
        pdf.round_trip.all()
        and pdf.piece_ids.map(list).to_list()
        == pdf.text.map(processor.encode).to_list()
    )


def test_pii_report_includes_pattern_spans_and_does_not_flag_clean_documents(
    beside_documents,
):
    for row in beside_documents(queries.personal_data_spans).itertuples():
        spans = [":".join(map(str, span)) for span in reference_spans(row.text)]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans) and {
            *spans
        } <= {*row.spans.split(",")}
        assert spans or not row.spans or sum(map(str.isdigit, row.text)) >= 8


def test_simhash_components_match_brute_force(beside_documents):
    pdf = beside_documents(queries.simhash_components)
    fingerprints = [reference_fingerprint(text) for text in pdf.text]
    groups = reference_groups(set(fingerprints), 4)
    min_doc_ids = pdf.doc_id.groupby(fingerprints).min().to_dict()
    assert pdf.fingerprint.to_list() == [
        f"{value % 2**64:016x}" for value in fingerprints
    ]
    assert pdf.component_id.to_list() == [
        min(min_doc_ids[other] for other in groups[value]) for value in fingerprints
    ]


def test_web_policy_agrees_with_quality_labels(beside_documents):
    pdf = (
        beside_documents(queries.quality_verdicts)
        .query("not base_failed")
        .dropna(subset="quality")
    )
    assert (
        pdf.kept[pdf.quality == 1].mean() >= 0.97
        and pdf.kept[pdf.quality == 0].mean() <= 0.2
    )


def test_packs_all_documents_as_efficiently_as_best_fit_decreasing(
    spark, sample_tables, db
):
    rows = queries.packed_pieces(spark, sample_tables).collect()
    docs = db.sql("SELECT doc_id, text FROM documents").fetchall()
    expected = [
        (doc_id, *metadata, zlib.crc32(ids))
        for doc_id, text in docs
        for *metadata, ids in reference_pieces(text, 1024)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert validate_and_count_sequences(rows, 1024) <= best_fit_decreasing(
        [row.length for row in rows], 1024
    )
