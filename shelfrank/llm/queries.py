"""One report per operator, each run over the full tables of a corpus folder.

Tables: documents (doc_id, text, lang, source, n_chars), labels (doc_id, toxic), benchmark (item_id, text) and
pages (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import (
    collocations,
    decontamination,
    language,
    packing,
    pieces,
    pii,
    quality,
    simhash,
    toxicity,
    url_filter,
    warc,
)
from shelfrank.llm.frames import in_fold, read_corpus
from shelfrank.llm.pii_patterns import PII_KINDS
from shelfrank.operators.staging import stage_in_folders
from shelfrank.sources.files import ScratchFolder

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents and flagging the rest as held out."""
    documents = read_corpus(spark, folder, "documents")
    held_out = in_fold(4, 2)
    model = language.fit_language_model(documents.filter(~held_out))
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, training on 80% of the labels and flagging the rest as held out."""
    documents = read_corpus(spark, folder, "documents")
    held_out = in_fold(5, 0)
    model = toxicity.fit_toxicity_model(
        documents, read_corpus(spark, folder, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    encoded = pieces.encode_pieces(read_corpus(spark, folder, "documents"), verify=True)
    return encoded.select(
        "doc_id", "piece_ids", F.array_size("piece_ids").alias("n_pieces"), "round_trip"
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.stop)
        ),
        ",",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a checksum of the pattern-matched spans."""
    documents = read_corpus(spark, folder, "documents")
    pattern_spans = F.filter("pii", lambda span: span.by_pattern)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii.find_pii(documents, pii.fit_tagger(documents)).select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        F.sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(F.col("pii")).alias("spans"),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus(spark, folder, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word overlap with the benchmark, with a count and checksum of the matching items."""
    documents, benchmark = (
        read_corpus(spark, folder, table) for table in ("documents", "benchmark")
    )
    return decontamination.measure_contamination(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(array_sort(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic metrics, failure bitmask, and outcome under the base and web policies.

    A document rejected by exactly one rule also gets that rule's name and how many documents only that rule rejects.
    """
    documents = read_corpus(spark, folder, "documents").select("doc_id", "text")
    metrics = stage_in_folders(quality.add_quality_metrics(documents).drop("text"))
    base_failed = ~quality.BASE_POLICY.keeps(F.col("failures"))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    outcome_columns = [
        "kept",
        "failures",
        "policy_version",
        "decisive_rule",
        "regained_documents",
    ]
    evaluated = quality.explain_rejections(
        quality.apply_policy(metrics, quality.WEB_POLICY), quality.WEB_POLICY
    )
    return evaluated.select(
        "doc_id", *metric_columns, base_failed.alias("base_failed"), *outcome_columns
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's capture metadata."""
    pages = read_corpus(spark, folder, "pages")
    archive_folder = ScratchFolder(spark, "archives")
    warc.write_archives(pages, archive_folder.path, min_revisit_bytes=0)
    archive_folder.remove_at_exit()

    def extract_page_id(metadata_column: str) -> Column:
        raw_id = F.get_json_object(
            F.get(metadata_column, 0).payload.cast("string"), "$.page_id"
        )
        return raw_id.cast(pages.schema["page_id"].dataType)

    return warc.assemble_captures(
        warc.read_records(spark, archive_folder.path, with_payloads=False)
    ).select(
        extract_page_id("metadata").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("original.metadata").alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the longest match for its URL in URL_RULES. Unmatched pages are allowed."""
    pages = read_corpus(spark, folder, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(
        pages, url_filter.build_rule_table(spark, URL_RULES)
    ).drop("url")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each piece's position and token id checksum."""
    document_pieces = packing.split_into_pieces(
        read_corpus(spark, folder, "documents").select("doc_id", "text")
    )
    return packing.pack_pieces(
        document_pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language by association strength."""
    return collocations.mine_collocations(read_corpus(spark, folder, "documents"))
