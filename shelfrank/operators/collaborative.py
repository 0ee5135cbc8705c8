"""Collaborative filtering: score items for each user from the neighbours of the items they interacted with.

A *source* is an item in the user's basket that has neighbours and is not abandoned. It contributes 1 to its own
score, and similarity times its weight to each neighbour outside the user's `used` history. Recommendations are
rows of (uid, rank, gid, score) for each user's top items.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfrank.functions import vectors
from shelfrank.functions.sparse import Rule
from shelfrank.operators.baskets import (
    Baskets,
    build_baskets,
    build_id_codes,
    decode_ids,
)
from shelfrank.operators.blending import Terms, blend, stage_lists
from shelfrank.operators.interactions import (
    split_history,
    count_interactions,
    with_eligibility,
)
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.ranking import (
    explode_lists,
    collect_ranked_lists,
    explode_user_lists,
)
from shelfrank.operators.similarity import find_nearest_items, build_neighbour_lists
from shelfrank.operators.staging import Staged, stage
from shelfrank.params import COSINE_DECIMALS, SCORE_DECIMALS, Params, require_at_least
from shelfrank.session import run_concurrently

_SOURCE_WEIGHT = "IF(abandoned, NULL, weight) AS weight"
_SCORING_COLUMNS = (
    _SOURCE_WEIGHT,
    "IF(abandoned, NULL, 1D) AS bonus",
    "IF(used, code, NULL) AS barred",
)


def _basket_terms(baskets: Baskets, items: DataFrame, *columns: str) -> Terms:
    return Terms(
        items.selectExpr("uid AS owner", "code AS via", *columns),
        baskets.sizes.items,
        baskets.sizes.longest,
    )


def _recommendation_rule(params: Params) -> Rule:
    return Rule(limit=params.picks, decimals=SCORE_DECIMALS)


def score_users(baskets: Baskets, neighbours: Staged, params: Params) -> DataFrame:
    """Return each user's recommendations. Users without a source item get none."""
    lists = blend(
        _basket_terms(baskets, baskets.items(), *_SCORING_COLUMNS),
        neighbours,
        _recommendation_rule(params),
    )
    return baskets.named(explode_user_lists(lists), "gid")


def score_unseen_items(
    baskets: Baskets, neighbours: Staged, params: Params
) -> DataFrame:
    """Like `score_users`, but exclude every item that the user has interacted with."""
    terms = _basket_terms(baskets, baskets.items(), _SOURCE_WEIGHT, "code AS barred")
    return baskets.named(
        explode_user_lists(blend(terms, neighbours, _recommendation_rule(params))),
        "gid",
    )


def explain_recommendations(
    baskets: Baskets, neighbours: Staged, params: Params
) -> DataFrame:
    """Return each recommendation with its source count, its top source and that source's contribution."""
    lists = blend(
        _basket_terms(baskets, baskets.items(), *_SCORING_COLUMNS),
        neighbours,
        _recommendation_rule(params),
        explained=True,
    )
    explanations = explode_lists(
        lists,
        "uid",
        gid="ids",
        score="scores",
        sources="counts",
        top_source="top_vias",
        top_amount="top_amounts",
    ).selectExpr(
        "uid", "gid", "score", "int(sources) AS sources", "top_source", "top_amount"
    )
    return baskets.named(explanations, "gid", "top_source")


def recommend_items(
    interaction_counts: Staged, params: Params, history_decimals: int | None = None
) -> DataFrame:
    """Generate recommendations from interaction counts with item-based collaborative filtering."""
    baskets = build_baskets(interaction_counts, params, history_decimals)
    return score_users(baskets, build_neighbour_lists(baskets, params), params)


def recommend_items_for_users(
    users: DataFrame, interaction_counts: Staged, params: Params
) -> DataFrame:
    """Like `recommend_items`, training on all users but scoring only those whose `uid` appears in `users`."""
    baskets = build_baskets(interaction_counts, params)
    target_baskets, neighbours = run_concurrently(
        users.sparkSession,
        lambda: baskets.of_users(users),
        lambda: build_neighbour_lists(baskets, params),
    )
    return score_users(target_baskets, neighbours, params)


def recommend_from_neighbours(
    click_counts: Staged, neighbours: DataFrame, params: Params
) -> DataFrame:
    """Recommend items to eligible users in `click_counts` from a saved item model of (gid, rank, other, similarity)."""
    lists = collect_ranked_lists(
        neighbours.selectExpr(
            "gid AS owner", "rank", "other AS id", "similarity AS score"
        )
    )
    items = stage(
        split_history(click_counts, params).selectExpr(
            "*", "gid AS code", "1D AS weight"
        )
    )
    terms = Terms(
        items.frame.selectExpr("uid AS owner", "gid AS via", *_SCORING_COLUMNS),
        items.rows,
        params.max_prefs,
    )
    return explode_user_lists(
        blend(terms, stage_lists(lists), _recommendation_rule(params))
    )


def join_recommendations_to_requests(
    requests: DataFrame, picks: DataFrame
) -> DataFrame:
    """Left join rank, gid and score from `picks` to `requests` on `uid`. Unmatched requests get one row with rank 0."""
    return join_dimension(requests, picks, "uid", "left").fillna({"rank": 0})


def _with_neighbour_flag(baskets: Baskets, neighbours: Staged) -> DataFrame:
    """Return the basket items with a `linked` flag indicating whether the item has neighbours."""
    items_with_neighbours = neighbours.frame.selectExpr(
        "owner AS code", "true AS linked"
    )
    return join_dimension(
        baskets.items(), items_with_neighbours, "code", "left", baskets.goods.bytes
    ).fillna({"linked": False})


def get_unserved_user_items(baskets: Baskets, params: Params) -> DataFrame:
    """Return (uid, gid) for all items of eligible users who have no source item and so get no recommendations."""
    items = _with_neighbour_flag(
        baskets, build_neighbour_lists(baskets, replace(params, neighbours=1))
    )
    unserved_users = (
        items.groupBy("uid")
        .agg(F.expr("max(linked AND NOT abandoned) AS served"))
        .filter("NOT served")
    )
    return baskets.named(
        baskets.of_users(unserved_users).items().selectExpr("uid", "code AS gid"), "gid"
    )


def most_popular_items(click_counts: Staged, count: int) -> Column:
    """Return the `count` items with the most distinct users as an array literal, breaking ties by the smaller id."""
    user_counts = click_counts.frame.groupBy("gid").count()
    item_ids = [
        row.gid for row in user_counts.orderBy(F.desc("count"), "gid").take(count)
    ]
    return F.lit(item_ids).cast(ArrayType(user_counts.schema["gid"].dataType))


def fill_with_popular(
    users: DataFrame, picks: DataFrame, popular_items: Column, size: int
) -> DataFrame:
    """Pad each user's recommendations up to `size` with `popular_items`, returning (uid, rank, gid, origin)."""
    return (
        picks.selectExpr("uid", "struct(rank, gid) AS pick")
        .unionByName(users.select("uid").distinct(), allowMissingColumns=True)
        .groupBy("uid")
        .agg(
            F.expr("sort_array(collect_list(pick)).gid AS own"),
            popular_items.alias("popular"),
        )
        .selectExpr(
            "*",
            f"posexplode(slice(array_union(own, popular), 1, {size})) AS (position, gid)",
        )
        .selectExpr(
            "uid",
            "position + 1 AS rank",
            "gid",
            "IF(position < size(own), 'cf', 'popular') AS origin",
        )
    )


def recommend_user_based(click_counts: Staged, params: Params) -> DataFrame:
    """Recommend unseen items, scored by the summed cosine similarity of the similar users who clicked them.

    This is user-based collaborative filtering: it runs the neighbour search with users and items transposed.
    The activity limit therefore also drops items with too many users, which say little about preferences.
    """
    interactions = with_eligibility(click_counts, params).filter("legal")
    transposed_params = replace(params, min_prefs=1, min_visits=1)
    transposed_baskets = build_baskets(
        count_interactions(
            interactions.selectExpr("gid AS uid", "uid AS gid", "1D AS score")
        ),
        transposed_params,
    )
    similar_users = stage_lists(
        find_nearest_items(transposed_baskets, transposed_params, ranked=False)
    )

    # A user's items are replicated for each similar user, so encode them as compact codes to reduce shuffle size.
    users_by_item = transposed_baskets.frame.selectExpr(
        "uid AS gid", "items.code AS owners"
    )
    item_codes = build_id_codes(users_by_item)
    seen_items = join_dimension(users_by_item, item_codes, "gid").selectExpr(
        "explode(owners) AS owner", "code AS barred"
    )
    similarity_terms = explode_lists(
        similar_users.frame, "owner", via="ids", weight="scores"
    ).drop("rank")
    terms = Terms(
        similarity_terms.unionByName(seen_items, allowMissingColumns=True),
        total=similar_users.measures["entries"] + transposed_baskets.sizes.items,
        per_owner=params.neighbours + params.max_prefs,
    )
    items_by_user = seen_items.groupBy("owner").agg(
        F.expr("collect_list(barred) AS ids")
    )
    lists = stage_lists(
        items_by_user.selectExpr("*", "array_repeat(1D, size(ids)) AS scores")
    )
    recommendations = transposed_baskets.named(
        blend(terms, lists, _recommendation_rule(params)), "owner"
    )
    return decode_ids(explode_user_lists(recommendations), item_codes, "gid")


def recommend_multi_hop(
    baskets: Baskets, params: Params, hops: int, fan_out: int
) -> DataFrame:
    """Recommend unseen items by the weight propagated to them in up to `hops` steps through the neighbour graph.

    Propagation is linear, so the distribution of a unit weight is computed once per starting item, and
    scoring a user only requires summing the lists of the items they liked.
    """
    require_at_least(1, hops=hops, fan_out=fan_out)
    neighbours = find_nearest_items(
        baskets,
        replace(params, neighbours=min(fan_out, params.neighbours)),
        ranked=False,
    )
    propagated = transitions = stage_lists(
        neighbours.selectExpr(
            "owner", "ids", f"{vectors.normalize_by_sum('scores')} AS scores"
        )
    )
    edges = explode_lists(transitions.frame, "owner", via="ids", weight="scores").drop(
        "rank"
    )
    first_hop = Terms(
        edges.selectExpr("*", "weight AS bonus"),
        transitions.measures["entries"],
        fan_out,
    )
    for _ in range(hops - 1):
        max_reachable = fan_out * (propagated.measures["longest"] + 1)
        propagated = stage_lists(
            blend(first_hop, propagated, Rule(limit=max_reachable, ranked=False))
        )

    items = _with_neighbour_flag(baskets, transitions).selectExpr(
        "uid", "code", "linked AND (used OR abandoned) AS starts"
    )
    with_start_counts = join_dimension(
        items, items.filter("starts").groupBy("uid").count(), "uid"
    )
    terms = _basket_terms(
        baskets,
        with_start_counts,
        "IF(starts, 1D / count, NULL) AS weight",
        "code AS barred",
    )
    return baskets.named(
        explode_user_lists(
            blend(terms, propagated, Rule(limit=params.picks, decimals=COSINE_DECIMALS))
        ),
        "gid",
    )
