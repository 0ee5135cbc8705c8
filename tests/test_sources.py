"""Tests for reading external sources and formats, and for publishing tables safely."""

from collections import Counter
from contextlib import closing
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import Word2Vec

from shelfrank import Inputs, TableSource
from shelfrank.operators.staging import stage
from shelfrank.plans.clicks import click_keys
from shelfrank.sources.files import shared_folder
from shelfrank.sources.jdbc import build_partition_predicates
from shelfrank.sources.published import MAX_CHANGE_SETS, Outputs, PublishedTable
from shelfrank.sources.tables import read_table
from shelfrank.sources.word2vec import word2vec_table
from shelfrank.streaming.runner import (
    lookup_previous_rows,
    key_bucket_sql,
    summed_table,
    open_upsert_table,
)
from tests.helpers import make_df, get_physical_plan, collect_sorted, write_tables


def read_source_table(spark, name: str, **source_kwargs):
    return read_table(spark, Inputs(tables={name: TableSource(**source_kwargs)}), name)


@pytest.fixture
def url(spark, tmp_path) -> str:
    """Return the JDBC URL of a fresh, embedded in-memory Derby database. Derby ships with Spark.

    Unlike Spark, the database uses locale-based collation, so "a" sorts before "B".
    """
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{tmp_path.name};create=true;territory=en_US;collation=TERRITORY_BASED"


def insert_products(spark, url: str, rows: list[tuple]) -> None:
    """Write the products table. Null IDs are set afterwards because Spark cannot write nulls to a Derby VARCHAR."""
    filled_rows = [("none" if sku is None else sku, title) for sku, title in rows]
    products_df = make_df(spark, filled_rows, "SKU string, TITLE string")
    products_df.write.jdbc(
        url, "products", properties={"createTableColumnTypes": "SKU VARCHAR(20)"}
    )
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        connection.createStatement().executeUpdate(
            "UPDATE products SET sku = NULL WHERE sku = 'none'"
        )


def test_reads_catalogue_over_jdbc(spark, url):
    make_df(
        spark, [(7, "红茶", 1.5)], "SKU int, TITLE string, PRICE double"
    ).write.jdbc(url, "products")
    options = {"url": url, "query": "SELECT sku, title FROM products"}
    items_df = read_source_table(
        spark, "goods_info", format="jdbc", options=options, columns={"goods_id": "sku"}
    )
    assert items_df.columns == ["goods_id", "title"] and collect_sorted(items_df) == [
        ("7", "红茶")
    ]


@pytest.mark.parametrize(
    "relation", [{"dbtable": "products"}, {"query": "SELECT sku, title FROM products"}]
)
def test_jdbc_read_partitions_evenly_on_string_ids(spark, url, relation):
    rows = [(f"{'aBéZ0'[n % 5]}{n}", "tea") for n in range(2000)]
    rows += [(sku, "odd") for sku in (None, "", "o'x", "a5", "\\")]
    insert_products(spark, url, rows)
    source_kwargs = {
        "format": "jdbc",
        "options": {"url": url, **relation},
        "columns": {"goods_id": "sku"},
    }
    items_df = read_source_table(
        spark, "goods_info", **source_kwargs, split_by="sku", connections=5
    )
    partition_sizes = Counter(
        items_df.selectExpr("spark_partition_id()").collect()
    ).values()
    assert (
        Counter(collect_sorted(items_df)) == Counter(rows)
        and len(partition_sizes) == 5
        and max(partition_sizes) < 1.2 * len(rows) / 5
    )


@pytest.mark.parametrize("ids", [[], [None, "same", "same"]])
def test_jdbc_read_without_boundaries_uses_single_partition(spark, url, ids):
    insert_products(spark, url, [(sku, "tea") for sku in ids])
    assert build_partition_predicates(
        spark, {"url": url, "dbtable": "products"}, "sku", 4
    ) == ["1 = 1"]
    with pytest.raises(ValueError, match="not the name of a column"):
        build_partition_predicates(
            spark, {"url": url, "dbtable": "products"}, "sku; --", 4
        )


def test_repr_hides_source_options():
    # Dummy password for testing.
    assert "letmein" not in repr(
        Inputs(tables={"goods_info": TableSource(options={"password": "letmein"})})
    )


def test_rejects_source_with_missing_columns(spark, tmp_path):
    (tmp_path / "goods.csv").write_text("goods_id,name\n1,tea\n")
    with pytest.raises(ValueError, match="title"):
        read_source_table(
            spark,
            "goods_info",
            path=str(tmp_path),
            format="csv",
            options={"header": "true"},
        )


def test_reads_word_list_from_text_file(spark, tmp_path):
    (tmp_path / "stop.txt").write_text("﻿的\r\n\nThe \n", encoding="utf-8")
    assert collect_sorted(
        read_source_table(spark, "stop_words", path=str(tmp_path), format="lines")
    ) == [("",), ("The ",), ("的",)]


def test_reads_word2vec_model_saved_by_spark_ml(spark, tmp_path):
    sentences_df = make_df(spark, [(["red", "tea", "cup"],)], "words array<string>")
    model = Word2Vec(inputCol="words", vectorSize=4, minCount=0).fit(sentences_df)
    model.save(str(tmp_path / "model"))
    loaded_df = read_source_table(
        spark, "word_vectors", path=str(tmp_path / "model"), format="word2vec"
    )
    assert (
        collect_sorted(loaded_df) == collect_sorted(word2vec_table(model))
        and loaded_df.count() == 3
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tmp_path):
    plan = get_physical_plan(click_keys(spark, write_tables(tmp_path)))
    assert (
        "StringStartsWith(store_key,click:)" in plan
        and "ReadSchema: struct<store_key:string>" in plan
    )


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = PublishedTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(0, 9, 1, 3).selectExpr(
                "IF(id < 8, id, raise_error('stopped')) AS id"
            )
        )
    assert collect_sorted(table.read()) == [(0,), (1,)] and not table.superseded()

    (first_version,) = table.versions()
    assert collect_sorted(table.replace(table.read().selectExpr("id + 10 AS id"))) == [
        (10,),
        (11,),
    ]
    assert (
        first_version.path in table.superseded() and Path(first_version.path).exists()
    )


def test_change_sets_are_idempotent_and_periodically_compacted(spark, tmp_path):
    outputs = Outputs(spark, tmp_path)
    schema = "key int, amount bigint"
    num_batches = MAX_CHANGE_SETS + 3
    sum_table = summed_table(outputs, "sums", schema, "key")
    upsert_table = open_upsert_table(outputs, "latest", schema, "key")
    for batch_id in range(num_batches):
        for table in (sum_table, sum_table, upsert_table):
            table.append(make_df(spark, [(0, batch_id)], schema), batch_id)
    assert collect_sorted(sum_table.read()) == [(0, sum(range(num_batches)))]
    assert collect_sorted(upsert_table.read()) == [(0, num_batches - 1)]
    assert collect_sorted(upsert_table.read(before=num_batches - 1)) == [
        (0, num_batches - 2)
    ]
    assert len(sum_table.versions()) <= MAX_CHANGE_SETS and outputs.superseded()


def test_small_batch_reads_only_its_bucket_and_does_not_rewrite_base(spark, tmp_path):
    table = open_upsert_table(
        Outputs(spark, tmp_path),
        "state",
        "key bigint, value string",
        "key",
        part=key_bucket_sql("key"),
    )
    table.append(
        spark.range(5000).selectExpr("id AS key", "md5(string(id)) AS value"), 0
    )
    (base,) = table.versions()
    for batch_id in range(1, MAX_CHANGE_SETS + 3):
        table.append(
            make_df(spark, [(7, str(batch_id))], "key bigint, value string"), batch_id
        )
    assert table.versions()[0] == base and len(table.versions()) < MAX_CHANGE_SETS

    # All other buckets are deliberately corrupted, so reading any of them would fail.
    (bucket_dir,) = Path(table.versions()[-1].path).glob("part=*")
    for file in Path(base.path).glob("part=*/*.parquet"):
        if file.parent.name != bucket_dir.name:
            file.write_text("corrupted")
    batch = stage(make_df(spark, [(7,)], "key bigint"))
    assert collect_sorted(lookup_previous_rows(table, 99, batch, "key")) == [
        (7, str(MAX_CHANGE_SETS + 2))
    ]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
