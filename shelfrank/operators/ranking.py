"""Top-k selection and ranked lists.

A *ranked list* DataFrame has one row per `owner`, with the parallel arrays `ids` and `scores` sorted by
descending score. Operators exchange this format because it moves one row where the exploded form moves hundreds.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from shelfrank.functions.scalars import meets_threshold, to_fixed_point
from shelfrank.functions.sparse import Rule, select_top_entries
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.staging import stage
from shelfrank.params import COSINE_DECIMALS, require_at_least

# Maximum number of lists per owner to merge in a single aggregation.
_FAN_IN = 1024


def top_k(df: DataFrame, group_cols: Sequence[str], order_by: str, k: int) -> DataFrame:
    """Return the first `k` rows of each group, sorted by the SQL clause `order_by`, with a 1-based `rank`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the limit within each
    partition before the shuffle, so a skewed group shuffles only `k` rows per partition.
    """
    require_at_least(1, k=k)
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by}) AS rank"
    return df.selectExpr("*", rank_sql).filter(f"rank <= {k}")


def lists_schema(owner: DataType, ids: DataType, **extra_types: DataType) -> StructType:
    """Build the ranked list schema from the owner type, the id type and the element types of any extra arrays."""
    element_types = {"ids": ids, "scores": DoubleType(), **extra_types}
    return StructType(
        [
            StructField("owner", owner),
            *(StructField(n, ArrayType(t)) for n, t in element_types.items()),
        ]
    )


def collect_ranked_lists(df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Collect (owner, rank, id, score) rows, few per owner, into ranked lists. Extra column `x` becomes array `xs`."""
    columns = ["id", "score", *extra_cols]
    entries = F.expr(
        f"sort_array(collect_list(struct(rank, {', '.join(columns)}))) AS best"
    )
    return (
        df.groupBy("owner")
        .agg(entries)
        .selectExpr("owner", *(f"best.{column} AS {column}s" for column in columns))
    )


def filter_cells_to_lists(
    df: DataFrame, rule: Rule, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Prune (owner, id, score) rows with `rule` and return the remaining rows as lists.

    If the rule has no limit, aggregation is skipped and each row becomes a single-element list.
    """
    df = df.filter(
        "NOT isnan(score)"
        if rule.floor is None
        else meets_threshold("score", rule.floor, rule.decimals)
    )
    if not rule.limit:
        return df.selectExpr(
            "owner",
            *(
                f"array({column}) AS {column}s"
                for column in ["id", "score", *extra_cols]
            ),
        )
    return collect_ranked_lists(
        top_k(
            df,
            ["owner"],
            f"{to_fixed_point('score', rule.decimals)} DESC, id",
            rule.limit,
        ),
        extra_cols,
    )


def explode_lists(lists: DataFrame, owner: str, **array_cols: str) -> DataFrame:
    """Explode lists to one row per entry: the owner aliased as `owner`, `rank`, and a column per `name=array`."""
    explode_sql = (
        f"posexplode(arrays_zip({', '.join(array_cols.values())})) AS (position, entry)"
    )
    fields = (f"entry.{array} AS {name}" for name, array in array_cols.items())
    return lists.selectExpr("owner", explode_sql).selectExpr(
        f"owner AS {owner}", "position + 1 AS rank", *fields
    )


def explode_user_lists(lists: DataFrame) -> DataFrame:
    """Explode per-user ranked lists into (uid, rank, gid, score)."""
    return explode_lists(lists, "uid", gid="ids", score="scores")


def explode_match_lists(lists: DataFrame) -> DataFrame:
    """Explode per-item ranked lists of matching channel items into (gid, rank, channel_gid, score)."""
    return explode_lists(lists, "gid", channel_gid="ids", score="scores")


def merge_lists(
    lists: DataFrame, k: int, group_cols: Sequence[str] = ("owner",)
) -> DataFrame:
    """Merge a small number of ranked lists per owner into one top-`k` list, keeping each id's maximum score."""

    @F.arrow_udf(lists.select("ids", "scores").schema.toNullable())
    def merge_top_k(ids: pa.Array, scores: pa.Array) -> pa.Array:
        return select_top_entries(ids, scores, Rule(limit=k, decimals=COSINE_DECIMALS))

    collected = lists.groupBy(*group_cols).agg(
        F.expr("collect_list(struct(ids, scores)) AS found")
    )
    return collected.select(
        *group_cols,
        F.inline(
            F.array(merge_top_k(F.flatten("found.ids"), F.flatten("found.scores")))
        ),
    )


def tree_merge_lists(lists: DataFrame, num_parts: int, k: int) -> DataFrame:
    """Merge lists like `merge_lists`, where an owner may have one list per `part` in [0, `num_parts`).

    Uses tree aggregation so that no group collects an unbounded number of lists.
    """
    while num_parts > 1:
        lists = merge_lists(
            lists.withColumn("part", F.expr(f"part DIV {_FAN_IN}")),
            k,
            ["owner", "part"],
        )
        num_parts = math.ceil(num_parts / _FAN_IN)
    return lists.drop("part")


def with_prefix_sum(
    df: DataFrame, key: str, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add `total_before`, the sum of `value_col` over the preceding rows with the same `key`.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned, summed
    within each partition, and offset by the group's totals in earlier partitions. `order_cols` must have no ties.
    """
    partitioned = stage(
        df.repartitionByRange(key, *order_cols).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    offsets = (
        partitioned.frame.groupBy(key, "_range")
        .agg(F.expr(f"sum({value_col}) AS _sum"))
        .selectExpr(
            key,
            "_range",
            f"sum(_sum) OVER (PARTITION BY {key} ORDER BY _range) - _sum AS _shift",
        )
        .filter("_shift != 0")
    )
    running_sum_sql = f"sum({value_col}) OVER (PARTITION BY {key}, _range ORDER BY {', '.join(order_cols)})"
    return join_dimension(
        partitioned.frame, offsets, [key, "_range"], "left", partitioned.bytes
    ).selectExpr(
        *df.columns,
        f"coalesce(_shift, 0) + {running_sum_sql} - {value_col} AS total_before",
    )
