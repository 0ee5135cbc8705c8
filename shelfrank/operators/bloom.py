"""Bloom filters that let rows skip a shuffle when their key is definitely not in a set too large to broadcast.

A filter never exceeds the broadcast limit; additional keys only raise its false positive rate. Callers must
still verify matching rows with an exact join or count.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.hashing import bloom_bit_mask, bloom_slot
from shelfrank.session import Limit

# This density gives a false positive rate of about 0.1%.
_KEYS_PER_SLOT = 2
_BYTES_PER_SLOT = 16


def max_filter_capacity(spark: SparkSession) -> int:
    """Return how many keys the largest filter can hold before its false positive rate degrades."""
    return _KEYS_PER_SLOT * max(1, Limit.BROADCAST_BYTES.of(spark) // _BYTES_PER_SLOT)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with `slots` slots, stored as one (_slot, _bits) row per non-empty slot."""

    rows: DataFrame
    slots: int

    @classmethod
    def of(cls, df: DataFrame, hash_sql: str, count: int) -> Self:
        """Build a filter over `hash_sql`, a well-mixed 64-bit hash with about `count` distinct values in `df`."""
        num_slots = max(
            1, min(count, max_filter_capacity(df.sparkSession)) // _KEYS_PER_SLOT
        )
        by_slot = df.groupBy(F.expr(f"{bloom_slot(hash_sql, num_slots)} AS _slot"))
        return cls(
            by_slot.agg(F.expr(f"bit_or({bloom_bit_mask(hash_sql)}) AS _bits")),
            num_slots,
        )

    def mark(self, df: DataFrame, hash_sql: str, flag_column: str) -> DataFrame:
        """Add `flag_column`, which is false only if the row's hash is not in the filter. Does not shuffle `df`."""
        probes = df.selectExpr(
            "*",
            f"{bloom_slot(hash_sql, self.slots)} AS _slot",
            f"{bloom_bit_mask(hash_sql)} AS _wanted",
        )
        joined = probes.join(F.broadcast(self.rows), "_slot", "left")
        return joined.select(
            *df.columns, F.expr("(_bits & _wanted) <=> _wanted").alias(flag_column)
        )

    def divide(self, df: DataFrame, hash_sql: str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows whose hash might be in the filter and rows whose hash definitely is not."""
        flagged = self.mark(df, hash_sql, "_passes")
        return flagged.filter("_passes").drop("_passes"), flagged.filter(
            "NOT _passes"
        ).drop("_passes")

    def for_tasks(self) -> Broadcast:
        """Broadcast the filter as the array expected by `hashing.might_contain`."""
        populated_slots = self.rows.toArrow()
        bit_array = np.zeros(self.slots, dtype=np.int64)
        bit_array[populated_slots["_slot"].to_numpy()] = populated_slots[
            "_bits"
        ].to_numpy()
        return self.rows.sparkSession.sparkContext.broadcast(bit_array.view(np.uint64))
