"""Shared helpers for corpus operators: reading tables, adding result columns and bounded sampling."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfrank.functions.arrays import list_lengths, slice_by_budget
from shelfrank.params import require_at_least

# Takes a batch of values and returns one sequence per result column.
Kernel = Callable[[pa.Array], Iterable]

_MAX_STRATA = 1000
_SAMPLE_HASH_RANGE = 1 << 52


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the table at `<folder>/<table>.parquet`."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table}.parquet")


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the vocabulary file at `path`, defaulting to `default_name` in the TOKENIZER_DIR directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of a vocabulary, or set TOKENIZER_DIR to the folder of {default_name}"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC32 of `doc_id` modulo `num_folds` equals `fold`. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_key() -> Column:
    """Build a join key that distinguishes documents even with null or duplicate IDs. Null IDs sort last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of `df` that are not in `names`, ignoring case."""
    excluded = {name.lower() for name in names}
    return [
        F.col("`{}`".format(name.replace("`", "``")))
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns.

    The `inline` generator prevents the optimizer from duplicating an expensive expression in every
    downstream filter and projection that uses it.
    """
    field_names = df.select(struct).schema[0].dataType.names
    return df.select(*columns_except(df, field_names), F.inline(F.array(struct)))


def valid_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8 bytes replaced so that Python can decode it."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def _byte_lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return _byte_lengths(values.field(0))
    if pa.types.is_list(values.type):
        return 4 * list_lengths(values)
    return pc.binary_length(values).fill_null(0).to_numpy()


def annotate(
    df: DataFrame,
    input_col: Column,
    schema: str,
    kernel_factory: Callable[[], Kernel],
    batch_bytes: int = 1 << 20,
) -> DataFrame:
    """Add the columns in `schema` by applying a kernel to `input_col`, without a shuffle.

    `kernel_factory` is called once per task. The kernel gets batches of about `batch_bytes`; values are never split.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @F.arrow_udf(result_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for start, stop in slice_by_budget(_byte_lengths(batch), batch_bytes):
                # Copy instead of slicing: some Arrow functions misread string arrays with a nonzero offset.
                columns = zip(
                    kernel(batch.take(np.arange(start, stop))), fields, strict=True
                )
                yield pa.StructArray.from_arrays(
                    [pa.array(c, field.type) for c, field in columns], fields=fields
                )

    return with_struct_fields(df, apply_kernel(input_col))


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of `text`."""
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


def bounded_sample(
    df: DataFrame, rows: int, hash_cols: list[str], strata: str | None = None
) -> DataFrame:
    """Return a deterministic sample of about `rows` rows per stratum, capped at `rows` times the number of strata.

    Rows are selected by a hash of `hash_cols`. Sampling rates come from an initial count per value of `strata`,
    so each task emits only its share of the sample.
    """
    require_at_least(1, rows=rows)
    stratum = F.col(strata).cast("string") if strata else F.lit("all")
    counts = (
        df.where(stratum.isNotNull())
        .groupBy(stratum)
        .count()
        .limit(_MAX_STRATA + 1)
        .collect()
    )
    if len(counts) > _MAX_STRATA:
        raise ValueError(
            f"{strata} has over {_MAX_STRATA} values, so it cannot be a class label"
        )
    if not counts:
        return df.limit(0)
    rates = F.create_map(
        *(F.lit(item) for label, count in counts for item in (label, rows / count))
    )
    priority = (
        F.pmod(F.xxhash64(*hash_cols), F.lit(_SAMPLE_HASH_RANGE))
        / _SAMPLE_HASH_RANGE
        / rates[stratum]
    )
    return df.where(priority < 1).orderBy(priority).limit(rows * len(counts))
