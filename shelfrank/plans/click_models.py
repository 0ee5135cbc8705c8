"""Collaborative filtering on raw clicks, where every click has a score of 1."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import collaborative, similarity
from shelfrank.operators.baskets import build_baskets
from shelfrank.operators.clicks import (
    time_decay_sql,
    filter_eligible_users,
    stage_timestamped_clicks,
    sessionize,
)
from shelfrank.operators.interactions import (
    sum_repeated_interactions,
    count_interactions,
)
from shelfrank.operators.ranking import collect_ranked_lists
from shelfrank.operators.serving import to_entries
from shelfrank.params import COSINE_DECIMALS, DEFAULTS, Params
from shelfrank.plans.steps import (
    load_click_counts,
    load_or_compute_recommendations,
    read_clicks,
    read_requests,
)
from shelfrank.sources.published import Outputs
from shelfrank.sources.tables import Source


def click_cf_recommendations(
    spark: SparkSession, source: Source, *, params: Params = DEFAULTS
) -> DataFrame:
    """Recommend items to each user with item-based collaborative filtering, the first half of the main pipeline."""
    return collaborative.recommend_items(load_click_counts(spark, source), params)


def related_goods_export(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    params: Params = DEFAULTS,
) -> DataFrame:
    """Publish each item's neighbours for "others also viewed", in the same JSON format as user recommendations."""
    baskets = build_baskets(load_click_counts(spark, source), params)
    export_params = replace(params, neighbours=min(params.neighbours, params.list_size))
    neighbours = similarity.explode_neighbour_lists(
        baskets,
        similarity.normalize_by_max(
            similarity.find_nearest_items(baskets, export_params)
        ),
    )
    ranked_lists = collect_ranked_lists(
        neighbours.selectExpr(
            "gid AS owner", "rank", "other AS id", "similarity AS score"
        )
    )
    return (
        Outputs(spark, output)
        .table("related_goods")
        .replace(to_entries(ranked_lists).toDF("gid", "related"))
    )


def cf_predict_users(
    spark: SparkSession, source: Source, *, params: Params = DEFAULTS, model: str = ""
) -> DataFrame:
    """Return recommendations for all logged `predict` requests. Users not in the model get one row with rank 0.

    `model` is the output directory of a job that saved a model. If omitted, the model is built from the clicks.
    """
    requests = read_requests(spark, source, "predict", "uid")
    recommendations = load_or_compute_recommendations(
        spark, source, requests, params, model
    )
    return collaborative.join_recommendations_to_requests(
        requests, recommendations
    ).select("request_id", "rank", "uid", "gid", "score")


def cf_popular_fallback(
    spark: SparkSession, source: Source, *, params: Params = DEFAULTS
) -> DataFrame:
    """Recommend items to every user with clicks, padding short lists with popular items."""
    click_counts = load_click_counts(spark, source)
    recommendations = collaborative.recommend_items(click_counts, params)
    popular_items = collaborative.most_popular_items(click_counts, params.picks)
    return collaborative.fill_with_popular(
        click_counts.frame, recommendations, popular_items, params.picks
    )


def user_based_recommendations(
    spark: SparkSession, source: Source, *, params: Params = DEFAULTS
) -> DataFrame:
    """Recommend items that similar users clicked (user-based collaborative filtering)."""
    return collaborative.recommend_user_based(load_click_counts(spark, source), params)


def recency_weighted_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    params: Params = DEFAULTS,
    half_life_days: float = 7.0,
) -> DataFrame:
    """Recommend items using time-decayed click weights. Age is measured from the latest click."""
    clicks = stage_timestamped_clicks(read_clicks(spark, source))
    weighted_clicks = clicks.frame.selectExpr(
        "uid",
        "gid",
        f"{time_decay_sql(clicks.measures['latest'], half_life_days)} AS score",
    )
    return collaborative.recommend_items(
        count_interactions(sum_repeated_interactions(weighted_clicks)),
        params,
        COSINE_DECIMALS,
    )


def session_co_clicks(
    spark: SparkSession,
    source: Source,
    *,
    params: Params = DEFAULTS,
    gap_minutes: int = 30,
) -> DataFrame:
    """Find item pairs that co-occur within a session, rather than across a user's entire history."""
    clicks = sessionize(
        filter_eligible_users(
            stage_timestamped_clicks(read_clicks(spark, source)), params
        ),
        gap_minutes,
    )
    session_items = clicks.select("uid", "session", "gid").distinct()
    sessions_as_users = session_items.selectExpr(
        "concat(session, ':', uid) AS uid", "gid", "1D AS score"
    )
    pairs = similarity.find_similar_pairs(
        build_baskets(
            count_interactions(sessions_as_users), replace(params, min_prefs=1)
        ),
        params.min_cosine,
    )
    return pairs.selectExpr("gid_a", "gid_b", "users AS sessions", "cosine")


def item_cosine_approx(
    spark: SparkSession,
    source: Source,
    *,
    params: Params = DEFAULTS,
    sample_users: int = 500,
) -> DataFrame:
    """Estimate similar item pairs from a bounded sample of each item's users."""
    baskets = build_baskets(load_click_counts(spark, source), params)
    return similarity.estimate_similar_pairs(baskets, params.min_cosine, sample_users)
