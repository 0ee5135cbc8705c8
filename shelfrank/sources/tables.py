"""Schemas, source configuration and readers for the input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank.sources.files import is_file
from shelfrank.sources.jdbc import read_jdbc_partitioned
from shelfrank.sources.keyed import read_published
from shelfrank.sources.word2vec import read_word2vec

SCHEMAS = {
    "click_store": "store_key string, store_value string, event_time timestamp_ntz",
    "user_prefs": "uid string, gid string, score double, event_time timestamp_ntz",
    "test_clicks": "uid string, gid string",
    "goods_info": "goods_id string, title string",
    "goods_channel": "goods_id string, title string",
    "word_vectors": "word string, vector array<float>",
    "word_dictionary": "word string",
    "stop_words": "word string",
    "recommend_store": "uid string, recommendations string",
    "recommend_batches": "uid string, recommendations string, run_id bigint",
    "store_requests": "request_id bigint, request_kind string, request_arg string, event_time timestamp_ntz",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
    "embeddings": "vec_id bigint, embedding array<float>",
}


@dataclass(frozen=True)
class TableSource:
    """Source configuration for one table, overriding the default Parquet files in the input folder.

    format: any Spark format such as "parquet", "csv", "json" or "jdbc", or one of
        "lines" (UTF-8 text, one word per line), "published" (the output of another job) and
        "word2vec" (a model saved by Spark ML).
    options: passed to the Spark reader, for example the URL, query and credentials of a database.
    columns: maps schema column names to source column names, where they differ.
    split_by: for "jdbc", a string column to range-partition the read on, using up to `connections` connections.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    columns: Mapping[str, str] = field(default_factory=dict)
    split_by: str | None = None
    connections: int = 8


@dataclass(frozen=True)
class Inputs:
    """An input folder containing `<table>.parquet` for each table, plus per-table source overrides."""

    folder: str | None = None
    tables: Mapping[str, TableSource] = field(default_factory=dict)

    def __post_init__(self):
        if unknown := sorted(set(self.tables) - set(SCHEMAS)):
            raise ValueError(
                f"unknown tables {unknown}; the inputs are {sorted(SCHEMAS)}"
            )


Source = str | Inputs


def _resolve_table_source(source: Source, name: str) -> TableSource:
    inputs = source if isinstance(source, Inputs) else Inputs(source)
    if name in inputs.tables:
        return inputs.tables[name]
    if not inputs.folder:
        raise ValueError(f"no location is given for the table {name}")
    return TableSource(f"{str(inputs.folder).rstrip('/')}/{name}.parquet")


def _load(spark: SparkSession, table_source: TableSource) -> DataFrame:
    match table_source.format:
        case "lines":
            return spark.read.text(table_source.path).toDF("word")
        case "published":
            return read_published(spark, table_source.path)
        case "word2vec":
            return read_word2vec(spark, table_source.path)
        case "jdbc" if table_source.split_by:
            return read_jdbc_partitioned(
                spark,
                table_source.options,
                table_source.split_by,
                table_source.connections,
            )
    return (
        spark.read.format(table_source.format)
        .options(**table_source.options)
        .load(table_source.path)
    )


def _conform_to_schema(
    df: DataFrame, name: str, table_source: TableSource
) -> DataFrame:
    """Select, rename and cast the source columns to match the table's schema."""
    fields = [
        (table_source.columns.get(f.name, f.name), f)
        for f in StructType.fromDDL(SCHEMAS[name])
    ]
    source_columns = {column.lower() for column in df.columns}
    if missing := [
        column for column, _ in fields if column.lower() not in source_columns
    ]:
        raise ValueError(
            f"the source of {name} lacks the columns {missing}; it has {df.columns}"
        )
    return df.selectExpr(
        *(f"CAST(`{c}` AS {f.dataType.simpleString()}) AS {f.name}" for c, f in fields)
    )


def read_table(
    spark: SparkSession, source: Source, name: str, checked: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    A plain folder path is assumed to match the schema, unless `checked` is set. Tables from `Inputs`, which the
    CLI uses, are always validated for missing columns and cast to the declared types.
    """
    table_source = _resolve_table_source(source, name)
    if checked or isinstance(source, Inputs):
        return _conform_to_schema(_load(spark, table_source), name, table_source)
    return spark.read.schema(SCHEMAS[name]).parquet(table_source.path)


def read_stream(
    spark: SparkSession, source: Source, name: str, batch_files: int
) -> DataFrame:
    """Read an input table as a file stream, with at most `batch_files` files per micro-batch."""
    table_source = _resolve_table_source(source, name)
    path = table_source.path
    if is_file(spark, path):
        # File streams require a folder or a glob, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.format(table_source.format).options(
        **table_source.options, maxFilesPerTrigger=batch_files
    )
    if table_source.columns:
        return _conform_to_schema(
            reader.schema(_load(spark, table_source).schema).load(path),
            name,
            table_source,
        )
    return reader.schema(SCHEMAS[name]).load(path)
