"""Joins that keep tasks balanced when join keys are skewed.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. The common
pattern here, joining rows with an aggregate of themselves, does not qualify, so hot keys are salted.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from shelfrank.functions.scalars import text
from shelfrank.operators.bloom import BloomFilter
from shelfrank.operators.staging import Staged, stage, stage_and_clean_shuffle
from shelfrank.session import Limit

# Cap the number of salted keys to bound the broadcast size. Any other key has too small a share of
# the rows to cause a straggler task.
_MAX_HOT_KEYS = 50_000
_MAX_SALTS = 10_000


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _deterministic_fields(schema: StructType, prefix: str = "") -> Iterator[str]:
    """Yield SQL paths of string and integer fields. A retried task may sum floats or collect lists in another order."""
    name_counts = Counter(name.lower() for name in schema.names)
    for field in schema:
        path = "{}`{}`".format(prefix, field.name.replace("`", "``"))
        if name_counts[field.name.lower()] > 1:
            continue
        if isinstance(field.dataType, StructType):
            yield from _deterministic_fields(field.dataType, f"{path}.")
        elif isinstance(field.dataType, StringType | IntegralType):
            yield path


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str,
    rows_per_task: int,
) -> DataFrame:
    """Run a shuffle join, salting each key with more than `rows_per_task` fact rows to spread it across tasks.

    `how` is "inner", "left", "left_semi" or "left_anti". The salt combines a row hash, which splits a key within
    a single partition, with the partition id, which separates even identical rows. Both are deterministic
    across task retries.
    """
    join_keys = _normalize_join_keys(on)
    hot_keys = stage(
        facts.groupBy(*join_keys)
        .count()
        .filter(f"count > {rows_per_task}")
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
        .selectExpr(
            *(f"{key} AS _hot_{key}" for key in join_keys),
            f"int(least(ceil(count / {rows_per_task}), {_MAX_SALTS})) AS _salts",
        )
    )
    if not hot_keys.rows:
        return facts.join(dimension.hint("merge"), join_keys, how)

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        is_hot_key = F.expr(" AND ".join(f"{key} <=> _hot_{key}" for key in join_keys))
        return df.join(F.broadcast(hot_keys.frame), is_hot_key, "left").selectExpr(
            *df.columns, salt_sql
        )

    row_hash_sql = (
        f"bigint(hash({', '.join(['_salts', *_deterministic_fields(facts.schema)])}))"
    )
    salted_facts = with_salt(
        facts,
        f"IF(_salts IS NULL, 0, int(pmod({row_hash_sql} + spark_partition_id(), _salts))) AS _salt",
    )
    replicated_dimension = with_salt(
        dimension, "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return salted_facts.join(
        replicated_dimension.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame | Staged,
    on: str | Sequence[str],
    how: str = "inner",
    most_bytes: int | None = None,
    reread: bool = True,
) -> DataFrame:
    """Join `facts` with `dimension`, using a broadcast join if it is known to be small and a salted join otherwise.

    `most_bytes` is a known upper bound on the dimension's size, such as the measured size of the table that
    it aggregates. If it is missing or exceeds the broadcast threshold, the dimension is staged and measured.
    Salting reads the facts twice. If they are expensive to recompute, disable `reread` to stage them before salting.
    """
    spark = facts.sparkSession
    broadcast_threshold = Limit.BROADCAST_BYTES.of(spark)
    if isinstance(dimension, DataFrame) and (
        most_bytes is None or most_bytes > broadcast_threshold
    ):
        dimension = stage(dimension)
    if isinstance(dimension, Staged):
        dimension, most_bytes = dimension.frame, dimension.bytes
    if most_bytes <= broadcast_threshold:
        return facts.join(F.broadcast(dimension), _normalize_join_keys(on), how)
    return salted_join(
        facts if reread else stage_and_clean_shuffle(facts).frame,
        dimension,
        on,
        how,
        Limit.TASK_ROWS.of(spark),
    )


def key_pushdown_predicate(keys: Staged, on: str) -> str | None:
    """Build a SQL IN predicate for pushdown from the string column `on` of `keys`, or None if `keys` is too large."""
    spark = keys.frame.sparkSession
    if keys.rows > Limit.LOOKUP_KEYS.of(spark) or keys.bytes > Limit.BROADCAST_BYTES.of(
        spark
    ):
        return None
    key_rows = (
        keys.frame.filter(f"{on} IS NOT NULL")
        .selectExpr(f"try_validate_utf8({on})", f"hex({on})")
        .collect()
    )
    literals = [
        f"CAST(X'{key_hex}' AS STRING)" if key is None else text(key)
        for key, key_hex in key_rows
    ]
    return f"{on} IN ({', '.join(literals)})" if literals else "false"


def filter_by_keys(df: DataFrame, keys: Staged, on: str) -> DataFrame:
    """Return the rows whose string column `on` is in the distinct `keys`, without shuffling the other rows.

    Small key sets are pushed down to the scan, and larger ones are broadcast. Above the broadcast threshold,
    a Bloom filter of the keys is broadcast instead.
    """
    if predicate := key_pushdown_predicate(keys, on):
        return df.filter(predicate)
    if keys.bytes > Limit.BROADCAST_BYTES.of(df.sparkSession):
        df, _ = BloomFilter.of(keys.frame, f"xxhash64({on})", keys.rows).divide(
            df, f"xxhash64({on})"
        )
    return join_dimension(df, keys, on, "left_semi", reread=False).select(*df.columns)


def lookup_and_aggregate(
    df: DataFrame, keys_column: str, lookup_table: Staged, on: str, *aggregates: str
) -> DataFrame:
    """Add to each row the SQL `aggregates` over the `lookup_table` rows that match its `keys_column` array.

    This replaces a broadcast lookup when the table is too large. Rows without a match get nulls.
    """
    with_row_id = stage(
        df.selectExpr("*", "monotonically_increasing_id() AS _row")
    ).frame
    matches = join_dimension(
        with_row_id.selectExpr("_row", f"explode({keys_column}) AS {on}"),
        lookup_table,
        on,
    )
    aggregated = matches.groupBy("_row").agg(*map(F.expr, aggregates))
    return with_row_id.join(aggregated.hint("merge"), "_row", "left").drop("_row")
