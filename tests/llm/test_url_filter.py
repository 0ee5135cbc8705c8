"""Test sweep-based URL filtering against brute-force rule matching. All URLs are synthetic."""

import random
from collections import Counter

import pytest

from shelfrank.llm.url_filter import apply_url_rules, build_rule_table
from shelfrank.session import Limit
from tests.helpers import make_df, override_limits, collect_sorted
from tests.llm.corpus import with_conflicting_columns

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def test_nested_rules_apply_across_range_partitions(spark, either_plan):
    rng = random.Random(1)

    def random_location() -> tuple[str, str]:
        labels = rng.choices(
            ["a", "a-b", "ab", "b", "é", "😀", ""], k=rng.randint(1, 4)
        )
        return ".".join(labels), rng.choice(["", "/", "/x", "/x/", "/x/long/", "/y"])

    rules = [(*random_location(), rng.choice(["allow", "block"])) for _ in range(80)]
    locations = [random_location() for _ in range(400)]

    def reference_match(host: str, path: str) -> tuple:
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[0]}")]
        matches = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in host_rules
            if path.startswith(p)
        ]
        return max(matches)[:1:-1] if matches else (None, "allow")

    pages = make_df(
        spark,
        [(n, f"http://{host}{path}?q") for n, (host, path) in enumerate(locations)],
        PAGES,
    )
    result_df = apply_url_rules(pages, make_df(spark, rules, RULES)).drop("url")
    assert collect_sorted(result_df) == [
        (n, *location, *reference_match(*location))
        for n, location in enumerate(locations)
    ]


def test_hot_url_is_spread_across_range_partitions(spark):
    pages = spark.range(2000).selectExpr(
        "id AS page_id", "'http://hot.example/' AS url"
    )
    with override_limits(spark, {Limit.TASK_ROWS: 300}):
        result_df = apply_url_rules(
            pages, build_rule_table(spark, [("block", "example")])
        )
    partition_sizes = Counter(
        result_df.selectExpr("verdict", "spark_partition_id()").collect()
    )
    assert {verdict for verdict, _ in partition_sizes} == {"block"} and max(
        partition_sizes.values()
    ) < 600


def test_handles_edge_case_urls_and_rules(spark):
    cases = [
        (None, None, "", "", None, "block"),
        (1, "example.com/en/", "", "", None, "block"),
        *[
            (
                2,
                "HTTP://WWW.Example.COM/En/?a=http://b/#c",
                "www.example.com",
                "/En/",
                "com",
                "allow",
            )
        ]
        * 2,
        (3, "x://example.com#/en/", "example.com", "", "com", "allow"),
        (
            4,
            "x://example.com/en/" + "a" * 99_999,
            "example.com",
            "/en/" + "a" * 99_999,
            "example.com/en/",
            "block",
        ),
        (5, "x://me@example.com.:80/", "me@example.com.:80", "/", None, "block"),
    ]
    rules_with_nulls = [
        ("COM", None, "allow"),
        (None, "/", "allow"),
        ("example.com", "", None),
    ]
    rules = make_df(
        spark,
        rules_with_nulls
        + [("example.com", "/en/", verdict) for verdict in ("allow", "block")],
        RULES,
    )
    pages = make_df(spark, cases, PAGES)
    result_df = apply_url_rules(
        with_conflicting_columns(pages, "host", "verdict", "key", "part"),
        rules,
        default="block",
    )
    assert collect_sorted(result_df) == [
        (*case[:2], *["extra"] * 3, *case[2:]) for case in cases
    ]
    bare_host_df = apply_url_rules(pages.filter("page_id = 5"), rules, bare_hosts=True)
    assert bare_host_df.first()[2:] == ("example.com", "/", "com", "allow")


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    page = make_df(spark, [(1, "x://a/")], PAGES)
    no_rules = build_rule_table(spark, [])
    assert apply_url_rules(make_df(spark, [], PAGES), no_rules).collect() == []
    assert collect_sorted(apply_url_rules(page, no_rules)) == [
        (1, "x://a/", "a", "/", None, "allow")
    ]
    with pytest.raises(Exception, match="unknown verdict deny"):
        apply_url_rules(page, build_rule_table(spark, [("deny", "a/")])).collect()
