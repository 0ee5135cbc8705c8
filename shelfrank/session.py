"""Spark session setup, and the size limits that operators use to partition their work."""

import contextvars
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from enum import Enum

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class Limit(Enum):
    """A size limit's Spark config key and default. Limits tune execution; none selects an algorithm or drops data."""

    BROADCAST_BYTES = ("spark.shelfrank.broadcastBytes", 64 << 20)
    TASK_ROWS = ("spark.shelfrank.taskRows", 250_000)
    BLOCK_CELLS = ("spark.shelfrank.blockCells", 1 << 24)
    WORKING_CELLS = ("spark.shelfrank.workingCells", 1 << 20)
    BAND_VALUES = ("spark.shelfrank.bandValues", 1 << 27)
    TILE_ROWS = ("spark.shelfrank.tileRows", 16_384)
    LOOKUP_KEYS = ("spark.shelfrank.lookupKeys", 1000)
    BUCKET_BYTES = ("spark.shelfrank.bucketBytes", 128 << 20)
    ROW_GROUP_BYTES = ("spark.shelfrank.rowGroupBytes", 4 << 20)

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default."""
        key, default = self.value
        return int(spark.conf.get(key, str(default)))


def build_session(
    name: str = "shelfrank", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with defaults tuned for these jobs, which `settings` can override.

    Master, memory and `spark.checkpoint.dir` are left to `spark-submit`. The jobs run on any other session too.
    """
    defaults = {
        "spark.ui.enabled": "false",
        # A run has many short stages, whose generated code would thrash the default codegen cache.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording the Python call site of every column costs more than building the column.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Rows here are expensive to process relative to their size, so small shuffles should stay parallel.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        # Let Spark clean up checkpoints of intermediate results once they are no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Streaming state holds every click key seen so far, which outgrows the heap.
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    }
    return (
        SparkSession.builder.appName(name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the session runs concurrently (`spark.default.parallelism`)."""
    return spark.sparkContext.defaultParallelism


def compute_chunk_count(
    spark: SparkSession, total_size: int, max_chunk_size: int
) -> int:
    """Return a chunk count for `total_size` that keeps each chunk within `max_chunk_size` and all cores busy."""
    cores = core_count(spark)
    min_chunks = math.ceil(total_size / max_chunk_size)
    if min_chunks > cores:
        return math.ceil(min_chunks / cores) * cores
    min_chunk_size = max(1, max_chunk_size // 128)
    return max(1, min_chunks, min(cores, total_size // min_chunk_size))


def compute_task_count(spark: SparkSession, num_chunks: int) -> int:
    """Return the number of tasks to use: one per chunk, capped to avoid too many shuffle partitions."""
    return min(
        num_chunks,
        max(
            16 * core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so that stragglers in one step do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
        return [future.result() for future in futures]
