"""Preprocessing of (uid, gid, score) interactions for collaborative filtering. Ids may be strings or integers.

A user is *eligible* (the `legal` column) if their positive row count is within the activity limits, which excludes
shared accounts and crawlers. An item is eligible if it has enough rows, regardless of score. The limits apply to
rows rather than distinct items, and an eligible user's zero and negative rows are retained.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scalars import is_finite, to_fixed_point
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.ranking import with_prefix_sum
from shelfrank.operators.staging import Staged, stage
from shelfrank.params import Params, require_at_least


def filter_valid_interactions(interactions: DataFrame) -> DataFrame:
    """Return the rows with non-null ids and a finite score."""
    return interactions.filter(
        f"uid IS NOT NULL AND gid IS NOT NULL AND {is_finite('score')}"
    )


def sum_repeated_interactions(interactions: DataFrame) -> DataFrame:
    """Aggregate valid interactions to one row per user and item, summing their scores."""
    return (
        filter_valid_interactions(interactions)
        .groupBy("uid", "gid")
        .agg(F.expr("sum(score) AS score"))
    )


def count_interactions(interactions: DataFrame) -> Staged:
    """Stage the collaborative filtering input: distinct valid (uid, gid, score) with their row count in `copies`."""
    counts = (
        filter_valid_interactions(interactions)
        .groupBy("uid", "gid", "score")
        .agg(F.expr("count(*) AS copies"))
    )
    return stage(counts, one_score="min(score) = max(score)")


def is_eligible_sql(positive_count_sql: str, params: Params) -> str:
    """Return a SQL predicate that checks whether a user's positive row count is within the activity limits."""
    return f"({positive_count_sql} BETWEEN {params.min_prefs} AND {params.max_prefs})"


def compute_user_activity(interactions: DataFrame, params: Params) -> DataFrame:
    """Return each user's counts of valid rows, positive rows and distinct liked items, and their eligibility status."""
    status_sql = f"""CASE WHEN positive_rows < {params.min_prefs} THEN 'too_few'
                      WHEN positive_rows > {params.max_prefs} THEN 'too_many' ELSE 'legal' END"""
    return (
        filter_valid_interactions(interactions)
        .groupBy("uid", "gid")
        .agg(F.expr("count(*) AS copies"), F.expr("count_if(score > 0) AS positive"))
        .groupBy("uid")
        .agg(
            F.expr("sum(copies) AS usable_rows"),
            F.expr("sum(positive) AS positive_rows"),
            F.expr("count_if(positive > 0) AS liked_goods"),
        )
        .selectExpr("*", f"{status_sql} AS status")
    )


def filter_eligible_rows(interactions: DataFrame, params: Params) -> DataFrame:
    """Return the valid rows of eligible users and eligible items, preserving values and duplicates."""
    valid_rows = filter_valid_interactions(interactions).selectExpr(
        "uid", "gid", "score"
    )
    users = valid_rows.groupBy("uid").agg(
        F.expr(f"{is_eligible_sql('count_if(score > 0)', params)} AS legal")
    )
    eligible_rows = join_dimension(
        valid_rows, users.filter("NOT legal").drop("legal"), "uid", "left_anti"
    )
    if params.min_visits > 1:
        rare_items = (
            valid_rows.groupBy("gid")
            .count()
            .filter(f"count < {params.min_visits}")
            .drop("count")
        )
        eligible_rows = join_dimension(eligible_rows, rare_items, "gid", "left_anti")
    return eligible_rows.selectExpr("uid", "gid", "score")


def with_eligibility(interaction_counts: Staged, params: Params) -> DataFrame:
    """Add the eligibility flag `legal` and the number of `pages` needed for the user's basket.

    Only positive rows are limited, so an eligible user may have ignored or disliked any number of items.
    """
    eligible_sql = is_eligible_sql("sum(IF(score > 0, copies, 0))", params)
    page_count = F.expr(
        f"IF({eligible_sql}, int(ceil(count(*) / {2 * params.max_prefs})), 0) AS pages"
    )
    page_overrides = (
        interaction_counts.frame.groupBy("uid").agg(page_count).filter("pages != 1")
    )
    return join_dimension(
        interaction_counts.frame,
        page_overrides,
        "uid",
        "left",
        interaction_counts.bytes,
    ).selectExpr(
        "uid",
        "gid",
        "score",
        "copies",
        "coalesce(pages, 1) > 0 AS legal",
        "coalesce(pages, 1) AS pages",
    )


def compute_item_norms(
    flagged_counts: DataFrame, *extra_aggregates: str, by: Sequence[str] = ("gid",)
) -> DataFrame:
    """Aggregate per item: total rows (`visits`), eligible users' rows and sum of squares, and SQL `extra_aggregates`."""
    return flagged_counts.groupBy(*by).agg(
        F.expr("sum(copies) AS visits"),
        F.expr("sum(IF(legal, copies, 0)) AS legal_rows"),
        F.expr("sum(IF(legal, copies * score * score, 0D)) AS norm"),
        *map(F.expr, extra_aggregates),
    )


def with_history_flags(
    df: DataFrame, by: str, params: Params, decimals: int | None = None
) -> DataFrame:
    """Flag whether any copies of each row fall within (`used`) or beyond (`abandoned`) the user's history limit.

    Each `by` group must contain all positive rows of an eligible user. `decimals` sets the comparison
    precision for scores that were computed rather than supplied as input.
    """
    sort_key = "score" if decimals is None else to_fixed_point("score", decimals)
    window_spec = (
        f"PARTITION BY {by} ORDER BY {sort_key} DESC, gid ROWS UNBOUNDED PRECEDING"
    )
    return df.selectExpr(
        "*", f"sum(IF(score > 0, copies, 0)) OVER ({window_spec}) AS last"
    ).selectExpr(
        *df.columns,
        f"score > 0 AND last - copies < {params.history} AS used",
        f"score > 0 AND last > {params.history} AS abandoned",
    )


def split_history(interaction_counts: Staged, params: Params) -> DataFrame:
    """Return (uid, gid, used, abandoned) for eligible users' liked items.

    History is truncated by row, so an item can have both flags set.
    """
    flagged_rows = with_history_flags(
        with_eligibility(interaction_counts, params).filter("legal AND score > 0"),
        "uid",
        params,
    )
    return flagged_rows.groupBy("uid", "gid").agg(
        F.expr("max(used) AS used"), F.expr("max(abandoned) AS abandoned")
    )


def build_inverted_index(
    interaction_counts: Staged, params: Params, page_size: int
) -> DataFrame:
    """Paginate each item's rows from eligible users as (gid, page, uids, scores), sorted by user and score."""
    require_at_least(1, page_size=page_size)
    eligible_rows = (
        with_eligibility(interaction_counts, params)
        .filter("legal")
        .drop("legal", "pages")
    )
    page_range_sql = f"sequence(total_before DIV {page_size}, (total_before + copies - 1) DIV {page_size})"
    page_copies_sql = f"least(total_before + copies, (page + 1) * {page_size}) - greatest(total_before, page * {page_size})"
    return (
        with_prefix_sum(eligible_rows, "gid", ["uid", "score"], "copies")
        .selectExpr("*", f"explode({page_range_sql}) AS page")
        .groupBy("gid", "page")
        .agg(
            F.expr(
                f"sort_array(flatten(collect_list(array_repeat(struct(uid, score), int({page_copies_sql}))))) AS hits"
            )
        )
        .selectExpr(
            "gid", "int(page + 1) AS page", "hits.uid AS uids", "hits.score AS scores"
        )
    )
