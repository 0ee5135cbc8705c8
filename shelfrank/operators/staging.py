"""Materialize intermediate results in shared storage to reuse them and measure their size.

Staging truncates lineage, so a later executor loss never triggers recomputation. Size metrics are
observed during the write, without an extra pass, and determine broadcast decisions and block counts.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from shelfrank.session import Limit, core_count, compute_chunk_count, compute_task_count
from shelfrank.sources.files import ScratchFolder, enable_checkpoints

_TARGET_PARTITION_BYTES = 4 << 20
_MAX_UNMEASURED_ROWS = 1 << 18


@dataclass(frozen=True)
class Staged:
    """A materialized intermediate result with its row count, in-memory size in bytes and any requested metrics."""

    frame: DataFrame
    rows: int
    bytes: int
    measures: dict


def _value_size_sql(value: str, kind: DataType, depth: int = 0) -> str:
    """Return a SQL expression that estimates the size in bytes of `value` in a Spark row."""
    match kind:
        case StringType() | BinaryType():
            return f"(16L + coalesce(octet_length({value}), 0))"
        case ArrayType(elementType=NumericType()):
            return f"(24L + 8L * coalesce(array_size({value}), 0))"
        case ArrayType():
            element_size = _value_size_sql(f"e{depth}", kind.elementType, depth + 1)
            return f"coalesce(aggregate({value}, 24L, (n{depth}, e{depth}) -> n{depth} + {element_size}), 8L)"
        case StructType():
            return "({})".format(
                " + ".join(
                    _value_size_sql(f"{value}.`{f.name}`", f.dataType, depth)
                    for f in kind
                )
            )
    return "8L"


def _row_size_sql(frame: DataFrame) -> str:
    return " + ".join(
        _value_size_sql(f"`{column.name}`", column.dataType) for column in frame.schema
    )


def _stage_with_metrics(
    frame: DataFrame, store: Callable[[DataFrame], DataFrame], measures: dict[str, str]
) -> Staged:
    metric_exprs = {
        "rows": "count(*)",
        "bytes": f"sum({_row_size_sql(frame)})",
        **measures,
    }
    observation = Observation()
    stored = store(
        frame.observe(
            observation,
            *(F.expr(f"{sql} AS `{name}`") for name, sql in metric_exprs.items()),
        )
    )
    raw_metrics = observation.get
    metrics = {name: raw_metrics[name] or 0 for name in metric_exprs}
    return Staged(stored, metrics.pop("rows"), metrics.pop("bytes"), metrics)


def stage(frame: DataFrame, **measures: str) -> Staged:
    """Checkpoint `frame`. `measures` are SQL aggregates to observe, which default to 0 if it is empty."""
    enable_checkpoints(frame.sparkSession)
    return _stage_with_metrics(frame, lambda observed: observed.checkpoint(), measures)


def stage_and_clean_shuffle(frame: DataFrame, **measures: str) -> Staged:
    """Checkpoint `frame` like `stage`, then immediately delete its upstream shuffle files.

    Spark otherwise keeps them until the driver runs garbage collection, so they accumulate in loops.
    """
    enable_checkpoints(frame.sparkSession)

    def checkpoint_and_clean(observed: DataFrame) -> DataFrame:
        checkpointed = observed.checkpoint()
        observed.rdd.cleanShuffleDependencies(blocking=True)
        return checkpointed

    return _stage_with_metrics(frame, checkpoint_and_clean, measures)


def stage_as_table(frame: DataFrame, **measures: str) -> Staged:
    """Materialize `frame` like `stage`, but as Parquet files, for iterative self-joins.

    A checkpoint keeps the optimizer's size estimate, which each self-join squares until query planning
    stalls. Reading the result back from Parquet resets the estimate to the actual size.
    """
    return _stage_with_metrics(frame, stage_in_folders, measures)


def stage_in_folders(frame: DataFrame, *keys: str) -> DataFrame:
    """Write `frame` as Parquet and read it back, partitioned by `keys` to enable partition pruning."""
    spark = frame.sparkSession
    folder = ScratchFolder(spark, "staged")
    (frame.hint("rebalance", *keys) if keys else frame).write.partitionBy(
        *keys
    ).parquet(folder.path)
    folder.remove_at_exit()
    return spark.read.schema(frame.schema).parquet(folder.path)


def stage_sequentially(spark: SparkSession, frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames, writing them sequentially so their broadcasts are not all needed at once."""
    folder = ScratchFolder(spark, "staged")
    for frame in frames:
        frame.write.parquet(folder.path, mode="append")
    folder.remove_at_exit()
    return spark.read.parquet(folder.path)


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for `frame`, which for a plain scan is the total file size."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_evenly(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition into small, even partitions ahead of work that is expensive relative to its input size.

    The partition count follows the optimizer's size estimate, with at least one per core. The keys are hashed
    first because Spark would eliminate a shuffle on the same keys as the previous one, and then coalesce the
    previous shuffle's partitions by size.
    """
    spark = frame.sparkSession
    num_chunks = max(
        core_count(spark),
        compute_chunk_count(spark, estimate_size_bytes(frame), _TARGET_PARTITION_BYTES),
    )
    return frame.repartition(compute_task_count(spark, num_chunks), F.xxhash64(*keys))


def repartition_small_scan(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by `key` if it is too small to split across all cores. Tiny and large scans are unchanged."""
    spark = scan.sparkSession
    is_small = (
        _TARGET_PARTITION_BYTES // 4
        < estimate_size_bytes(scan)
        <= core_count(spark) * _TARGET_PARTITION_BYTES
    )
    return scan.repartition(core_count(spark), key) if is_small else scan


def collect_if_small(staged: Staged) -> pa.Table | None:
    """Collect all rows if their measured size is within the broadcast limit, otherwise return None."""
    return (
        staged.frame.toArrow()
        if staged.bytes <= Limit.BROADCAST_BYTES.of(staged.frame.sparkSession)
        else None
    )


def collect_or_stage(
    frame: DataFrame, row_bytes: int, **measures: str
) -> pa.Table | Staged:
    """Collect a typically small DataFrame if it is within the broadcast limit, otherwise stage it with `measures`.

    The first attempt skips staging. It fetches only as many rows of `row_bytes` as fit the limit and nulls out wider
    rows, which bounds its size. The DataFrame is staged and measured only if that result may be incomplete.
    """
    if max_rows := min(
        Limit.BROADCAST_BYTES.of(frame.sparkSession) // row_bytes, _MAX_UNMEASURED_ROWS
    ):
        fits_sql = f"{_row_size_sql(frame)} <= {row_bytes}"
        masked_cols = (
            f"IF({fits_sql}, `{name}`, NULL) AS `{name}`" for name in frame.columns
        )
        rows = (
            frame.selectExpr(f"{fits_sql} AS _fits", *masked_cols)
            .limit(max_rows)
            .toArrow()
        )
        if len(rows) < max_rows and rows[0].to_numpy().all():
            return rows.remove_column(0)
    staged = stage(frame, **measures)
    collected = collect_if_small(staged)
    return staged if collected is None else collected
