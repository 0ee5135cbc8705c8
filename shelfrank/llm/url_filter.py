"""Match URLs against allow and block rules with a sort-merge range join.

With its labels reversed, a host and all its subdomains form one key interval: `com.example.` up to `com.example/`.
These intervals are either nested or disjoint. URLs and rules are range-partitioned on the same boundaries and sorted
together, and a sweep tracks the open intervals on a stack. Neither side is broadcast, so both can be large.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.frames import bounded_sample, columns_except
from shelfrank.session import Limit, compute_chunk_count, compute_task_count

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 32
_MAX_BOUNDARY_CHARS = 300
_RESULT_COLUMNS = ("host", "path", "rule", "verdict")


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a (host, path, verdict) DataFrame from pairs such as ("block", "example.com/ads/")."""
    rows = [
        (host, slash + path, verdict)
        for verdict, pattern in rules
        for host, slash, path in [pattern.partition("/")]
    ]
    columns = [pa.array([row[i] for row in rows], pa.string()) for i in range(3)]
    return spark.createDataFrame(pa.table(columns, ["host", "path", "verdict"]))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _UPPER, _UPPER.lower())


def _with_reversed_host_key(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "key", F.expr("concat(array_join(reverse(split(host, '[.]')), '.'), '.')")
    )


def _parse_urls(pages: DataFrame, bare_hosts: bool) -> DataFrame:
    """Parse URLs into (row, host, path, key, place). `place` is the salted key, so a host can span many partitions."""
    url = F.make_valid_utf8(F.coalesce(F.col("url"), F.lit("")))
    host = _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    if bare_hosts:
        host = F.regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", "")
    salt_columns = [name for name in ("page_id", "url") if name in pages.columns]
    parsed = pages.select(
        F.struct(*columns_except(pages, _RESULT_COLUMNS)).alias("row"),
        host.alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        F.hex(F.xxhash64(*salt_columns)).alias("salt"),
    )
    return (
        _with_reversed_host_key(parsed)
        .withColumn("place", F.concat("key", "salt"))
        .drop("salt")
    )


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return the rules as (host, path, verdict, key, place), deduplicated by host and path."""
    is_valid = F.col("verdict").isin(ALLOW, BLOCK)
    verdict = F.when(is_valid, F.col("verdict")).otherwise(
        F.raise_error(F.concat(F.lit("unknown verdict "), "verdict"))
    )
    non_null = rules.dropna(subset=["host", "verdict"])
    by_rule = non_null.groupBy(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    return _with_reversed_host_key(
        by_rule.agg(F.max(verdict).alias("verdict"))
    ).withColumn("place", F.col("key"))


def _sample_range_boundaries(range_keys: DataFrame) -> list[str]:
    """Sample boundaries that split `range_keys` into similarly sized partitions. They affect only load balancing."""
    spark = range_keys.sparkSession
    num_ranges = compute_task_count(
        spark, compute_chunk_count(spark, range_keys.count(), Limit.TASK_ROWS.of(spark))
    )
    sample = bounded_sample(range_keys, num_ranges * _SAMPLES_PER_RANGE, ["place"])
    keys = sorted(
        key
        for (key,) in sample.select(
            F.left("place", F.lit(_MAX_BOUNDARY_CHARS))
        ).collect()
    )
    return (
        sorted({keys[len(keys) * i // num_ranges] for i in range(1, num_ranges)})
        if keys
        else []
    )


def _range_index(key: Column, boundaries: list[str]) -> Column:
    """Count the boundaries less than or equal to `key`, using binary search."""
    if not boundaries:
        return F.lit(0)
    bounds = F.lit(boundaries)
    steps = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda idx, step: F.when(
            F.get(bounds, idx + step - 1) <= key, idx + step
        ).otherwise(idx),
    )


@dataclass
class _ActiveHostRules:
    """Rules for a host whose interval contains the current sweep position."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)


def _longest_prefix_match(
    stack: list[_ActiveHostRules], path: str, default: str
) -> tuple[str | None, str]:
    rule, verdict = None, default
    for entry in stack:
        for length in entry.path_lengths:
            if (prefix := path[:length]) in entry.verdicts and len(
                entry.host + prefix
            ) >= len(rule or ""):
                rule = entry.host + prefix
                verdict = entry.verdicts[prefix]
    return rule, verdict


def _match_sorted_urls(
    batches: Iterator[pa.RecordBatch], default: str
) -> Iterator[pa.RecordBatch]:
    """Match URLs to rules in one pass over rows sorted by key. Rows with a non-null verdict are rules."""
    stack: list[_ActiveHostRules] = []
    for batch in batches:
        matches = []
        columns = (
            batch[name].to_pylist() for name in ("key", "host", "path", "verdict")
        )
        for key, host, path, verdict in zip(*columns, strict=True):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                matches.append(_longest_prefix_match(stack, path, default))
                continue
            if not stack or stack[-1].key != key:
                stack.append(_ActiveHostRules(key, host))
            stack[-1].verdicts[path] = verdict
            stack[-1].path_lengths.add(len(path))
        if matches:
            urls = batch.filter(pc.is_null(batch["verdict"]))
            match_columns = [
                pa.array(column, pa.string()) for column in zip(*matches, strict=True)
            ]
            yield pa.record_batch(
                [urls["row"], urls["host"], urls["path"], *match_columns],
                ["row", *_RESULT_COLUMNS],
            )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, bare_hosts: bool = False
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the best matching `rule`, and the `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased; `bare_hosts` also strips
    userinfo, port and trailing dot. The path then runs up to `?` or `#`. Both are empty if the URL is null or has
    no `://`.

    A rule (host, path, verdict) matches its host and all subdomains when its path is a prefix of the URL path. The
    longest rule wins, with ties going to the longer host, then to "block". Unmatched URLs get a null `rule` and the
    `default` verdict. Rules with a null host or verdict are ignored, and a null path matches every path.

    All columns of `pages` are shuffled once, so drop large unused columns first.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}, got {default}")
    urls = _parse_urls(pages, bare_hosts)
    intervals = _build_rule_intervals(rules)
    boundaries = _sample_range_boundaries(
        urls.select("place").union(intervals.select("place"))
    )
    first_partition = _range_index(F.col("place"), boundaries)
    last_partition = _range_index(
        F.expr("concat(left(key, length(key) - 1), '/')"), boundaries
    )
    merged = urls.withColumn("part", first_partition).unionByName(
        intervals.withColumn(
            "part", F.explode(F.sequence(first_partition, last_partition))
        ),
        allowMissingColumns=True,
    )
    partitioned = merged.drop("place").repartitionById(len(boundaries) + 1, "part")
    ordered = partitioned.sortWithinPartitions("key", F.isnull("verdict"))
    schema = merged.selectExpr(
        "row", "host", "path", "verdict AS rule", "verdict"
    ).schema
    return ordered.mapInArrow(
        lambda batches: _match_sorted_urls(batches, default), schema
    ).select("row.*", *_RESULT_COLUMNS)
