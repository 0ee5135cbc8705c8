"""Bulk operations on a key-value store. Keys match exactly, and dump rows with the same key are exact duplicates."""

from itertools import starmap

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import slice_by_budget
from shelfrank.operators.bloom import BloomFilter, max_filter_capacity
from shelfrank.operators.joins import join_dimension, filter_by_keys
from shelfrank.operators.staging import (
    Staged,
    stage,
    stage_in_folders,
    stage_sequentially,
)

_HASHED_KEY = "xxhash64(store_key)"
# Files are hashed into this many buckets, which bounds the set collected per key even if it appears in every file.
_NUM_FILE_BUCKETS = 1 << 14


def distinct_keys(requests: DataFrame) -> Staged:
    """Stage the distinct non-null `store_key` values of the requests."""
    return stage(requests.select("store_key").dropna().distinct())


def lookup_values(requests: DataFrame, dump: DataFrame) -> DataFrame:
    """Add the `store_value` for each request's `store_key`, or null if the key is absent."""
    matches = filter_by_keys(
        dump.select("store_key", "store_value"), distinct_keys(requests), "store_key"
    )
    return join_dimension(requests, matches.distinct(), "store_key", "left").select(
        *requests.columns, "store_value"
    )


def find_existing_keys(dump: DataFrame, keys: Staged) -> DataFrame:
    """Return the subset of the distinct `keys` that exist in the dump."""
    return filter_by_keys(dump.select("store_key"), keys, "store_key").distinct()


def _file_bucket(dump: DataFrame) -> Column:
    """Return the bucket of each row's source file, for file pruning. A dump that is not a file scan has one bucket."""
    try:
        return F.pmod(
            F.hash(dump.metadataColumn("_metadata")["file_path"]),
            F.lit(_NUM_FILE_BUCKETS),
        )
    except AnalysisException:
        return F.lit(0)


def _flag_candidate_rows(dump: DataFrame, keys: Staged) -> DataFrame:
    """Add a `suspect` flag that is true for every row whose key is duplicated or in `keys`, with few false positives.

    Too many such keys would saturate a single Bloom filter and flag every row. In that case the dump's files are
    read in batches, each with a filter built from only the keys in that batch.
    """
    spark = dump.sparkSession
    bucket = _file_bucket(dump)
    occurrences = dump.select("store_key", bucket.alias("lot")).unionByName(
        keys.frame, allowMissingColumns=True
    )
    key_counts = occurrences.groupBy("store_key").agg(
        F.expr("count(*) AS count"), F.expr("collect_set(lot) AS lots")
    )
    candidate_keys = stage(
        key_counts.filter("count > 1").selectExpr("store_key", "explode(lots) AS lot"),
        divisible="min(lot) < max(lot)",
    )
    if (
        candidate_keys.rows <= max_filter_capacity(spark)
        or not candidate_keys.measures["divisible"]
    ):
        return BloomFilter.of(
            candidate_keys.frame, _HASHED_KEY, candidate_keys.rows
        ).mark(dump, _HASHED_KEY, "suspect")

    by_bucket = stage_in_folders(candidate_keys.frame, "lot")
    bucket_sizes = np.zeros(_NUM_FILE_BUCKETS, dtype=np.int64)
    for bucket_id, count in by_bucket.groupBy("lot").count().collect():
        bucket_sizes[bucket_id] = count

    def flag_bucket_range(start: int, stop: int) -> DataFrame:
        bloom = BloomFilter.of(
            by_bucket.filter(by_bucket.lot.between(start, stop - 1)),
            _HASHED_KEY,
            bucket_sizes[start:stop].sum(),
        )
        return bloom.mark(
            dump.filter(bucket.between(start, stop - 1)), _HASHED_KEY, "suspect"
        )

    return stage_sequentially(
        spark,
        starmap(
            flag_bucket_range, slice_by_budget(bucket_sizes, max_filter_capacity(spark))
        ),
    )


def deduplicate_and_delete_keys(dump: DataFrame, keys: Staged) -> DataFrame:
    """Deduplicate the dump and remove the given keys.

    Duplicates are detected from the key column alone. A Bloom filter of the duplicate and deleted keys then lets
    nearly all other rows pass through at scan time, so their values are never shuffled.
    """
    flagged_rows = _flag_candidate_rows(dump, keys)
    candidates = flagged_rows.filter("suspect").drop("suspect")
    passthrough = flagged_rows.filter("NOT suspect").drop("suspect")
    return passthrough.unionByName(
        join_dimension(
            candidates, keys, "store_key", "left_anti", reread=False
        ).distinct()
    )


def get_first_deletions(requests: DataFrame) -> Staged:
    """Reduce (request_id, request_kind, store_key) to one row per key, with its first delete's id as `gone_at`."""
    first_delete_id = F.expr(
        "min(IF(request_kind = 'del', request_id, NULL)) AS gone_at"
    )
    return stage(
        requests.filter("store_key IS NOT NULL")
        .groupBy("store_key")
        .agg(first_delete_id)
    )


def replay_requests(requests: DataFrame, initial_entries: Staged) -> DataFrame:
    """Add `found` and `store_value` to requests, as if they were processed sequentially in id order.

    `initial_entries` has (store_key, store_value, gone_at) for the keys initially in the store. Deleted keys are never
    reinserted, so a request finds its key unless it comes after the first deletion, and no sort is needed.
    """
    found_sql = "held IS NOT NULL AND (gone_at IS NULL OR request_id <= gone_at)"
    joined = join_dimension(
        requests,
        initial_entries.frame.selectExpr("*", "true AS held"),
        "store_key",
        "left",
        initial_entries.bytes,
    )
    return joined.selectExpr(
        *requests.columns,
        f"{found_sql} AS found",
        f"IF({found_sql} AND request_kind = 'get', store_value, NULL) AS store_value",
    )
