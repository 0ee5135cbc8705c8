"""Streaming reads and deduplication of the key-value dump."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.memory import handing_back
from shelfrank.operators.clicks import filter_click_records, validate_records
from shelfrank.sources.tables import Source, read_stream


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream on `keys` without a watermark. Rows with equal keys are treated as duplicates.

    Spark's stateful deduplication has no map-side combine, so all duplicates of a hot key would be
    shuffled to one task. Deduplicating each Arrow batch before the shuffle limits that skew.
    """
    return stream.mapInArrow(
        handing_back(_deduplicate_within_batches), stream.schema
    ).dropDuplicates(list(keys))


def read_record_stream(
    spark: SparkSession, source: Source, batch_files: int
) -> DataFrame:
    """Read the stream of raw click records, including duplicates."""
    return filter_click_records(read_stream(spark, source, "click_store", batch_files))


def read_validated_stream(
    spark: SparkSession, source: Source, batch_files: int
) -> DataFrame:
    """Read the stream of click records, validated and deduplicated on `store_key`."""
    return deduplicate_stream(
        validate_records(read_record_stream(spark, source, batch_files)), "store_key"
    )
