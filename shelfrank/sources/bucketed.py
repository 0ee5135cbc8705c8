"""Bucketed Parquet files optimized for key lookups.

Rows are hashed into Spark buckets, so a join on the key needs no shuffle on the bucketed side, and a filter on a few
keys opens only those keys' files. Each file is sorted and split into small row groups with min/max key statistics
and a Bloom filter, which let the reader skip row groups that do not contain a requested key.

Spark supports bucketing only for catalog tables, so the files are registered during query planning as an external
table with a generated name. Dropping that table does not delete the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from shelfrank.functions.scalars import text
from shelfrank.session import Limit


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"shelfrank_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def indexed_writer(df: DataFrame, key: str) -> DataFrameWriter:
    """Return a writer for sorted Parquet files with small row groups and a Bloom filter on `key`."""
    options = {
        "parquet.block.size": Limit.ROW_GROUP_BYTES.of(df.sparkSession),
        f"parquet.bloom.filter.enabled#{key}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
        # Parquet writes no Bloom filter for a dictionary-encoded column.
        f"parquet.enable.dictionary#{key}": False,
    }
    return df.sortWithinPartitions(key).write.format("parquet").options(**options)


def write_bucketed(df: DataFrame, folder: str, key: str, num_buckets: int) -> None:
    """Write one indexed file per bucket into a new folder."""
    with _temporary_table_name(df.sparkSession) as name:
        writer = indexed_writer(df.repartition(num_buckets, key), key)
        writer.bucketBy(num_buckets, key).sortBy(key).saveAsTable(name, path=folder)


def read_bucketed(
    spark: SparkSession, folder: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read the output of `write_bucketed`, exposing its bucketing to the optimizer."""
    with _temporary_table_name(spark) as name:
        bucket_spec = (
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION {text(folder)}"
        )
        return spark.table(name)
