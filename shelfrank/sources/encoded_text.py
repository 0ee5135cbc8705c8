"""Text files in encodings such as GBK, which Spark's built-in readers and writers do not support.

Spark's text format passes the bytes of a string through unchanged, so lines are encoded just before
writing and decoded just after reading.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LEGACY_CHARSET_CONFIGS = (
    "spark.sql.legacy.javaCharsets",
    "spark.sql.legacy.codingErrorAction",
)


@contextmanager
def _allow_legacy_charsets(spark: SparkSession) -> Iterator[None]:
    """Temporarily let `encode` and `decode` accept any Java charset and replace unmappable characters.

    Expressions capture these configs when they are built, so the original values are restored before execution.
    """
    original_conf = {key: spark.conf.get(key, None) for key in _LEGACY_CHARSET_CONFIGS}
    try:
        for key in original_conf:
            spark.conf.set(key, "true")
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_lines(lines_df: DataFrame, path: str, encoding: str) -> None:
    """Write the `line` column to a new folder. Unmappable characters become question marks."""
    with _allow_legacy_charsets(lines_df.sparkSession):
        encoded_df = lines_df.select(F.encode("line", encoding).cast("string"))
    encoded_df.write.text(path, lineSep="\n")


def read_lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Read LF-delimited text files into a `line` column."""
    raw_df = spark.read.text(path, lineSep="\n")
    with _allow_legacy_charsets(spark):
        return raw_df.select(F.decode(F.expr("binary(value)"), encoding).alias("line"))
