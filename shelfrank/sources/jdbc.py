"""Parallel JDBC reads, range-partitioned on a string column.

Spark partitions JDBC reads only on numeric, date and timestamp columns, so this module computes ranges for string ids.
Only the database compares ids, so the ranges are correct under any collation and can be read with index range scans.
"""

import re
from bisect import bisect_left
from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.params import require_at_least

# Number of ids sampled as candidate boundaries. Each adds a column to one query; all common databases allow this many.
_BOUNDARY_CANDIDATES = 256
# Any id works as a boundary, so sample only those that need no escaping in any SQL dialect.
_SAFE_ID_PATTERN = r"\A[\p{L}\p{N} _.:/#@+=-]+\z"


def _parse_jdbc_options(options: Mapping[str, str]) -> tuple[str, dict[str, str]]:
    """Split JDBC options into the relation to select from and the connection options."""
    conn_options = {
        name: str(value)
        for name, value in options.items()
        if name not in ("dbtable", "query")
    }
    return options.get("dbtable") or f"({options['query']}) given", conn_options


def build_partition_predicates(
    spark: SparkSession, options: Mapping[str, str], column: str, partitions: int
) -> list[str]:
    """Build up to `partitions` predicates on `column` that split the rows into ranges of roughly equal size.

    Reads only the ids, in one pass that keeps a bounded sample. Every row matches exactly one predicate,
    including rows that are inserted later or have a null id.
    """
    require_at_least(1, partitions=partitions)
    if not re.fullmatch(r'\w+|"\w+"|`\w+`', column):
        raise ValueError(f"{column!r} is not the name of a column")
    relation, conn_options = _parse_jdbc_options(options)

    def run_query(projection: str) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(**conn_options, query=f"SELECT {projection} FROM {relation}")
            .load()
        )

    ids_df = run_query(column).toDF("id").filter(F.col("id").rlike(_SAFE_ID_PATTERN))
    sample = ids_df.orderBy(F.xxhash64("id", F.monotonically_increasing_id())).take(
        _BOUNDARY_CANDIDATES
    )
    candidates = sorted({row.id for row in sample})
    rank_exprs = (
        f"COUNT(CASE WHEN {column} < '{bound}' THEN 1 END) AS below_{n}"
        for n, bound in enumerate(candidates)
    )
    total_rows, *candidate_ranks = map(
        int, run_query(", ".join(["COUNT(*) AS total_rows", *rank_exprs])).first()
    )
    bound_by_rank = dict(zip(candidate_ranks, candidates, strict=True))
    ranks = sorted(bound_by_rank.keys() - {0})
    bound_indices = {
        bisect_left(ranks, total_rows * n / partitions) for n in range(1, partitions)
    } - {len(ranks)}
    bounds = [f"'{bound_by_rank[ranks[n]]}'" for n in sorted(bound_indices)]
    if not bounds:
        return ["1 = 1"]
    inner_ranges = (
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    )
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner_ranges,
        f"{column} >= {bounds[-1]}",
    ]


def read_jdbc_partitioned(
    spark: SparkSession, options: Mapping[str, str], column: str, partitions: int
) -> DataFrame:
    """Read the table or query in the Spark JDBC `options`, using one connection per range of `column`."""
    relation, conn_options = _parse_jdbc_options(options)
    predicates = build_partition_predicates(spark, options, column, partitions)
    return spark.read.jdbc(
        conn_options.pop("url"),
        relation,
        predicates=predicates,
        properties=conn_options,
    )
