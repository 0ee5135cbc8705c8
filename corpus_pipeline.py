"""Turn raw documents into training token ids: identify language, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes the session, the previous stage's output and the corpus directory. Its result is written to
shared storage and read back, so losing an executor never recomputes an earlier stage. All stages except the
last preserve their input columns. Every stage processes the full text without truncation, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import decontamination, language, pieces, pii, simhash
from shelfrank.llm.frames import in_fold, read_corpus
from shelfrank.operators.staging import stage_as_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages learned from the `lang` labels.

    A document is not filtered on its own label, which may be null. Duplicate rows are kept or dropped together.
    """
    return language.filter_by_language_confidence(
        docs, language.fit_language_model(docs.filter(~in_fold(4, 2)))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id (nulls last) in each group.

    Null and blank texts form one group.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`, and update `n_chars` to the new length if the column exists.

    All rows are kept, including duplicates, and null texts stay null.
    """
    masked_df = pii.mask_pii(docs, pii.fit_tagger(docs))
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize texts, adding or overwriting `piece_ids`, `n_pieces` (both null for null text) and `round_trip`."""
    return pieces.encode_pieces(docs, verify=True).withColumn(
        "n_pieces", F.array_size("piece_ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("sentencepiece", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in the corpus directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage_as_table(apply_stage(spark, docs, sf_dir)).frame
    return docs
