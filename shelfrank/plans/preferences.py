"""Collaborative filtering on weighted interactions, with a job for each intermediate result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import collaborative, graph, interactions, similarity
from shelfrank.operators.baskets import build_baskets
from shelfrank.operators.interactions import count_interactions
from shelfrank.params import DEFAULTS, Params, require_positive
from shelfrank.plans.steps import (
    load_preference_baskets,
    load_preference_counts,
    publish_model,
)
from shelfrank.session import run_concurrently
from shelfrank.sources.published import Outputs
from shelfrank.sources.tables import Source, read_table


def user_activity(
    spark: SparkSession, source: Source, *, params: Params = DEFAULTS
) -> DataFrame:
    """Classify users as eligible for collaborative filtering, or as below or above the activity thresholds."""
    return interactions.compute_user_activity(
        read_table(spark, source, "user_prefs"), params
    )


def legal_prefs(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    params: Params = DEFAULTS
) -> DataFrame:
    """Publish the input to collaborative filtering: the interactions of eligible users and items."""
    eligible_prefs = interactions.filter_eligible_rows(
        read_table(spark, source, "user_prefs"), params
    )
    return Outputs(spark, output).table("legal_prefs").replace(eligible_prefs)


def item_norms(
    spark: SparkSession, source: Source, *, params: Params = DEFAULTS
) -> DataFrame:
    """Compute each item's popularity and the squared L2 norm of its score vector."""
    return interactions.compute_item_norms(
        interactions.with_eligibility(load_preference_counts(spark, source), params)
    )


def user_history_split(
    spark: SparkSession, source: Source, *, params: Params = DEFAULTS
) -> DataFrame:
    """Split each user's liked items into those used for scoring and those beyond the history limit."""
    return interactions.split_history(load_preference_counts(spark, source), params)


def item_user_index(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    params: Params = DEFAULTS,
    page_size: int = 1000
) -> DataFrame:
    """Publish an inverted index from items to users and scores, paginated to limit row size for popular items."""
    index = interactions.build_inverted_index(
        load_preference_counts(spark, source), params, page_size
    )
    return Outputs(spark, output).table("item_user_index").replace(index)


def item_pair_cosine(
    spark: SparkSession, source: Source, *, params: Params = DEFAULTS
) -> DataFrame:
    """List all similar item pairs with their raw cosine similarity, before top-k truncation or normalization."""
    return similarity.find_similar_pairs(
        load_preference_baskets(spark, source, params), params.min_cosine
    )


def cf_item_neighbours(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    params: Params = DEFAULTS
) -> DataFrame:
    """Publish the item model: each item's nearest neighbours, normalized by its maximum similarity."""
    baskets = load_preference_baskets(spark, source, params)
    neighbours = similarity.normalize_by_max(
        similarity.find_nearest_items(baskets, params)
    )
    return (
        Outputs(spark, output)
        .table("item_neighbours")
        .replace(similarity.explode_neighbour_lists(baskets, neighbours))
    )


def item_neighbours_summed(
    spark: SparkSession, source: Source, *, params: Params = DEFAULTS
) -> DataFrame:
    """Build neighbours from true cosine similarities by first summing repeated user-item interactions."""
    baskets = build_baskets(
        count_interactions(
            interactions.sum_repeated_interactions(
                read_table(spark, source, "user_prefs")
            )
        ),
        params,
    )
    neighbours = similarity.normalize_by_max(
        similarity.find_nearest_items(baskets, params), "scores AS cosines"
    )
    return similarity.explode_neighbour_lists(baskets, neighbours, cosine="cosines")


def cf_user_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    params: Params = DEFAULTS
) -> DataFrame:
    """Run collaborative filtering end to end, publish the neighbours and recommendations, and return the latter."""
    return publish_model(
        Outputs(spark, output), load_preference_baskets(spark, source, params), params
    )


def cf_unseen_recommendations(
    spark: SparkSession, source: Source, *, params: Params = DEFAULTS
) -> DataFrame:
    """Recommend only items that the user has not interacted with yet."""
    baskets = load_preference_baskets(spark, source, params)
    return collaborative.score_unseen_items(
        baskets, similarity.build_neighbour_lists(baskets, params), params
    )


def cf_explanations(
    spark: SparkSession, source: Source, *, params: Params = DEFAULTS
) -> DataFrame:
    """Explain each recommendation with the item in the user's history that contributed most to it."""
    baskets = load_preference_baskets(spark, source, params)
    return collaborative.explain_recommendations(
        baskets, similarity.build_neighbour_lists(baskets, params), params
    )


def multi_hop_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    params: Params = DEFAULTS,
    hops: int = 3,
    fan_out: int = 10
) -> DataFrame:
    """Recommend items beyond direct neighbours by propagating user scores through the item similarity graph."""
    return collaborative.recommend_multi_hop(
        load_preference_baskets(spark, source, params), params, hops, fan_out
    )


def purchase_recommendations(
    spark: SparkSession, source: Source, *, params: Params = DEFAULTS
) -> DataFrame:
    """Recommend parts to customers from their order lines, with quantities as weights."""
    orders = read_table(spark, source, "orders").withColumnRenamed(
        "o_orderkey", "l_orderkey"
    )
    order_lines = read_table(spark, source, "lineitem").join(orders, "l_orderkey")
    purchases = order_lines.selectExpr(
        "o_custkey AS uid", "l_partkey AS gid", "l_quantity AS score"
    )
    return collaborative.recommend_items(count_interactions(purchases), params)


def cf_model_refresh(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    params: Params = DEFAULTS
) -> DataFrame:
    """Refresh the previous day's item model with the latest day's interactions, and return the changes.

    One day of data changes the norms of most items, and therefore nearly every similarity. The new model is
    fully recomputed for that reason, and only the diff is merged into the stored table. The old model is written
    to a separate table, so readers of `item_similarities` never revert to it during a rerun.
    """
    prefs = read_table(spark, source, "user_prefs")
    (latest_day,) = prefs.selectExpr("date(max(event_time))").first()
    old_prefs = prefs.filter(
        F.coalesce(F.expr("date(event_time)") < F.lit(latest_day), F.lit(True))
    )
    old_counts, baskets = run_concurrently(
        spark,
        lambda: count_interactions(old_prefs),
        lambda: build_baskets(count_interactions(prefs), params),
    )
    old_model, new_model = run_concurrently(
        spark,
        lambda: similarity.build_neighbour_lists(
            build_baskets(old_counts, params, like=baskets), params
        ).frame,
        lambda: similarity.build_neighbour_lists(baskets, params).frame,
    )
    outputs = Outputs(spark, output)
    model_diff = baskets.named(
        similarity.diff_models(old_model, new_model), "gid", "other"
    )
    old_similarities, changes = run_concurrently(
        spark,
        lambda: outputs.table("old_item_similarities").replace(
            similarity.explode_neighbour_lists(baskets, old_model).drop("rank")
        ),
        lambda: outputs.table("item_similarity_changes").replace(model_diff),
    )
    outputs.table("item_similarities").replace(
        similarity.apply_changes(old_similarities, changes)
    )
    return changes


def prefs_dense_core(
    spark: SparkSession,
    source: Source,
    *,
    params: Params = DEFAULTS,
    min_goods: int = 5,
    min_users: int = 5
) -> DataFrame:
    """Compute the bipartite k-core of positive interactions, where both `min_goods` and `min_users` hold."""
    positive_prefs = interactions.with_eligibility(
        load_preference_counts(spark, source), params
    ).filter("legal AND score > 0")
    return graph.bipartite_k_core(
        positive_prefs.select("uid", "gid"), min_goods, min_users
    )


def item_similarity_groups(
    spark: SparkSession,
    source: Source,
    *,
    params: Params = DEFAULTS,
    link_cosine: float = 0.5
) -> DataFrame:
    """Group items into connected components of the similarity graph, using `link_cosine` as the edge threshold."""
    require_positive(link_cosine=link_cosine)
    baskets = load_preference_baskets(spark, source, params)
    components = graph.connected_components(
        similarity.find_similar_code_pairs(baskets, link_cosine)
    )
    return baskets.named(components.withColumnRenamed("node", "gid"), "gid", "group_id")


def item_walk_rank(
    spark: SparkSession,
    source: Source,
    *,
    params: Params = DEFAULTS,
    steps: int = 20,
    damping: float = 0.85
) -> DataFrame:
    """Score item centrality by running PageRank on the item similarity graph."""
    baskets = load_preference_baskets(spark, source, params)
    pagerank = graph.compute_pagerank(
        similarity.find_nearest_items(baskets, params, ranked=False), steps, damping
    )
    return baskets.named(pagerank.withColumnRenamed("owner", "gid"), "gid")
