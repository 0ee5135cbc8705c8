"""Sums of the distinct products of a user's scores for two items, for any number of scores.

Only positive rows are capped, so a valid user may have any number of distinct scores for one item. These are never
collected into one row. They are split into pages, and a task computes the outer product of two pages (a *tile*). The
products are then hash-partitioned into buckets (`range`) to co-locate duplicates, and each bucket is deduplicated and
summed independently.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import flatten_values, to_list_column, run_starts
from shelfrank.functions.hashing import mix64
from shelfrank.functions.products import product_sums_by_row
from shelfrank.operators.joins import join_dimension, salted_join
from shelfrank.operators.staging import stage
from shelfrank.session import Limit, core_count, compute_chunk_count, compute_task_count

_TILES_PER_BLOCK = 16
_PAGES_PER_TASK = 8


def build_page_pairs(scores: DataFrame) -> tuple[DataFrame, int]:
    """Return (uid, a, b, left, right, ranges) for each pair of pages of different items, and the task count to use."""
    spark = scores.sparkSession
    max_cells = Limit.BLOCK_CELLS.of(spark)
    page_size = max(2, math.isqrt(max_cells // _TILES_PER_BLOCK))
    counts = stage(scores.groupBy("uid", "good").count().filter("count > 1"))
    per_user = counts.frame.groupBy("uid").agg(
        F.expr("(pow(sum(count), 2) - sum(pow(count, 2))) / 2 AS products")
    )
    num_tasks = compute_task_count(
        spark,
        compute_chunk_count(
            spark, int(per_user.agg(F.sum("products")).first()[0] or 0), max_cells
        ),
    )

    with_counts = join_dimension(scores, counts, ["uid", "good"]).selectExpr(
        "*", f"ceil(count / {page_size}) AS pages"
    )
    by_page = with_counts.groupBy(
        "uid", "good", "count", "pages", F.expr("pmod(hash(score), pages) AS page")
    )
    pages = stage(by_page.agg(F.expr("collect_list(score) AS scores"))).frame
    left, right = (
        pages.toDF("uid", side, *(f"{name}_{side}" for name in pages.columns[2:]))
        for side in "ab"
    )
    page_pairs = salted_join(left, right, "uid", "inner", _PAGES_PER_TASK).filter(
        "a < b"
    )
    parallelism_sql = f"least(pages_a * pages_b, {max(2, core_count(spark))})"
    num_buckets_sql = (
        f"greatest(ceil(double(count_a) * count_b / {max_cells}), {parallelism_sql})"
    )
    tiles = page_pairs.repartition(num_tasks, "uid", "a", "b", "page_a", "page_b")
    return (
        tiles.selectExpr(
            "uid",
            "a",
            "b",
            "scores_a AS left",
            "scores_b AS right",
            f"{num_buckets_sql} AS ranges",
        ),
        num_tasks,
    )


def partition_products(tiles: DataFrame) -> DataFrame:
    """Hash-partition each tile's distinct products into `ranges` buckets, as (uid, a, b, range, products)."""

    def bucket_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            products = np.unique(
                np.outer(flatten_values(tile["left"]), flatten_values(tile["right"]))
            )
            buckets = (
                mix64(products.view(np.uint64)) % tile["ranges"][0].as_py()
            ).astype(np.int64)
            order = buckets.argsort()
            starts = run_starts(buckets[order])
            keys = tile.select(["uid", "a", "b"]).take(np.zeros_like(starts))
            bucketed = to_list_column(
                products[order], np.diff(starts, append=len(order))
            )
            yield keys.append_column(
                "range", pa.array(buckets[order[starts]])
            ).append_column("products", bucketed)

    schema = tiles.selectExpr("uid", "a", "b", "0L AS range", "left AS products").schema
    return tiles.mapInArrow(bucket_products, schema.toNullable())


def sum_score_products(scores: DataFrame) -> DataFrame:
    """Sum the distinct score products per user for each pair of items that both have multiple scores.

    Takes distinct (uid, good, score) rows and returns (uid, a, b, amount).
    """
    tiles, num_tasks = build_page_pairs(scores)

    @F.arrow_udf("double")
    def sum_tile(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(product_sums_by_row(left, right))

    def sum_bucket(rows: pa.Table) -> pa.Table:
        amount = np.unique(flatten_values(rows["products"])).sum()
        return rows.select(["uid", "a", "b"])[:1].append_column("amount", [[amount]])

    tile_sums = tiles.filter("ranges = 1").select(
        "uid", "a", "b", sum_tile("left", "right").alias("amount")
    )
    partitioned = partition_products(tiles.filter("ranges > 1")).repartition(
        num_tasks, "uid", "a", "b", "range"
    )
    bucket_sums = partitioned.groupBy("uid", "a", "b", "range").applyInArrow(
        sum_bucket, tile_sums.schema.toNullable()
    )
    return tile_sums.unionByName(
        bucket_sums.groupBy("uid", "a", "b").agg(F.expr("sum(amount) AS amount"))
    )
