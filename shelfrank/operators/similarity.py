"""Item-item similarity based on shared users.

Each user contributes to the *dot* of two items every distinct product of a score for one and a score for
the other. The cosine is the dot divided by the square root of the product of the items' norms. Norms count
duplicate rows and dots do not, so this is the standard cosine only after `sum_repeated_interactions`.

Lists identify items by their codes in `Baskets`; exploded rows use the original ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import vectors
from shelfrank.functions.scalars import meets_threshold
from shelfrank.functions.sparse import Rule
from shelfrank.operators.baskets import Baskets
from shelfrank.operators.blending import stage_lists
from shelfrank.operators.co_occurrence import PairJoin
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.ranking import explode_lists
from shelfrank.operators.score_products import sum_score_products
from shelfrank.operators.staging import Staged, stage
from shelfrank.params import COSINE_DECIMALS, Params, require_at_least

# Similarities within this tolerance are treated as unchanged.
_SIMILARITY_TOLERANCE = "1e-9"

_IS_IGNORED = "(x.weight = 0 AND NOT x.varied)"
_CONTRIBUTES_TO_DOT = f"x.norm > 0 AND NOT {_IS_IGNORED}"


def _build_pair_join_input(
    baskets: Baskets, item_filter: str = _CONTRIBUTES_TO_DOT
) -> DataFrame:
    """Build the `PairJoin` input from the basket items that match `item_filter`.

    Each pair of a user's pages gets its own row, as does each pair of multi-score items in a multi-page basket.
    """
    pages = baskets.frame.selectExpr(
        "uid", "page", "pages", f"filter(items, x -> {item_filter}) AS items"
    )
    df = pages.selectExpr(
        "uid",
        "items",
        "items.weight AS takes",
        "items.weight AS gives",
        "pages = 1 AS whole",
    )
    if baskets.most_pages > 1:
        other_pages_sql = "explode(array_remove(sequence(0, pages - 1), page)) AS met"
        replicated = pages.filter("pages > 1 AND size(items) > 0").selectExpr(
            "*", other_pages_sql
        )
        left = replicated.selectExpr(
            "uid", "page AS taking", "met AS giving", "items AS a"
        )
        right = replicated.selectExpr(
            "uid", "met AS taking", "page AS giving", "items AS b"
        )
        page_pairs = left.join(
            right.hint("merge"), ["uid", "taking", "giving"]
        ).selectExpr(
            "uid",
            "concat(a, b)",
            "concat(a.weight, array_repeat(double(NULL), size(b)))",
            "concat(array_repeat(double(NULL), size(a)), b.weight)",
            "false",
        )
        df = df.union(page_pairs)
    columns = [
        "uid",
        "takes",
        "gives",
        "whole",
        "items.code AS ids",
        *(f"items.{name}" for name in baskets.carried),
    ]
    if baskets.paged_scores is None:
        return df.selectExpr(
            *columns, *([] if baskets.one_score else ["items.scores AS several"])
        )
    product_sums = sum_score_products(
        baskets.paged_scores.filter("good.norm > 0")
    ).selectExpr(
        "uid",
        "array(a, b) AS items",
        "array(amount, amount) AS takes",
        "array(1D, 1D) AS gives",
        "false AS whole",
    )
    summed_separately_sql = "transform(items, x -> x.varied AND NOT whole) AS apart"
    basket_rows = df.selectExpr(
        *columns, "items.scores AS several", summed_separately_sql
    )
    return basket_rows.union(
        product_sums.selectExpr(
            *columns, "array(array(), array())", "array(false, false)"
        )
    )


def _build_pair_join(baskets: Baskets, df: DataFrame) -> PairJoin:
    return PairJoin(df.drop("uid"), baskets.sizes, baskets.small_profiles())


def build_item_pair_join(baskets: Baskets) -> PairJoin:
    """Build the `PairJoin` that compares the items in the baskets."""
    return _build_pair_join(baskets, _build_pair_join_input(baskets))


def find_nearest_items(
    baskets: Baskets, params: Params, ranked: bool = True
) -> DataFrame:
    """Return lists of each item's nearest neighbours, excluding itself, scored by cosine similarity."""
    return build_item_pair_join(baskets).closest(
        Rule(params.neighbours, params.min_cosine, COSINE_DECIMALS, ranked)
    )


def truncate_neighbours(neighbours: DataFrame, params: Params) -> DataFrame:
    """Truncate ranked `find_nearest_items` lists to stricter settings than they were computed with."""
    match_count_sql = f"size(filter(scores, cosine -> {meets_threshold('cosine', params.min_cosine, COSINE_DECIMALS)}))"
    return (
        neighbours.filter(
            meets_threshold("scores[0]", params.min_cosine, COSINE_DECIMALS)
        )
        .selectExpr("*", f"least({match_count_sql}, {params.neighbours}) AS kept")
        .selectExpr(
            "owner", "slice(ids, 1, kept) AS ids", "slice(scores, 1, kept) AS scores"
        )
    )


def normalize_by_max(neighbours: DataFrame, *extra_exprs: str) -> DataFrame:
    """Divide each neighbour list's cosines by their maximum, and also select any SQL `extra_exprs`."""
    return neighbours.selectExpr(
        "owner",
        "ids",
        f"{vectors.divide_by_scalar('scores', 'array_max(scores)')} AS scores",
        *extra_exprs,
    )


def build_neighbour_lists(
    baskets: Baskets, params: Params, ranked: bool = False
) -> Staged:
    """Build and stage the item model: each item's neighbour list, normalized to a maximum similarity of 1."""
    return stage_lists(normalize_by_max(find_nearest_items(baskets, params, ranked)))


def explode_neighbour_lists(
    baskets: Baskets, neighbours: DataFrame, **array_cols: str
) -> DataFrame:
    """Explode ranked neighbour lists into (gid, rank, other, any extra `array_cols`, similarity)."""
    return baskets.named(
        explode_lists(
            neighbours, "gid", other="ids", **array_cols, similarity="scores"
        ),
        "gid",
        "other",
    )


def to_ordered_pairs(pairs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Project `PairJoin` output to pairs with `gid_a` < `gid_b`, plus any SQL `extra_exprs`."""
    return pairs.selectExpr(
        "least(owner, other) AS gid_a", "greatest(owner, other) AS gid_b", *extra_exprs
    )


def find_similar_code_pairs(baskets: Baskets, min_cosine: float) -> DataFrame:
    """Return the codes of every item pair with a cosine of at least `min_cosine`."""
    return to_ordered_pairs(build_item_pair_join(baskets).pairs(min_cosine))


def _add_ignored_user_counts(pairs: DataFrame, baskets: Baskets) -> DataFrame:
    """Add to each pair's `users` count the users with multi-page baskets who have both items but ignored either."""
    items = baskets.frame.filter("pages > 1").selectExpr("uid", "explode(items) AS x")
    items_a, items_b = (
        items.selectExpr(
            "uid", f"x.code AS gid_{side}", f"{_IS_IGNORED} AS ignored_{side}"
        )
        for side in "ab"
    )
    pairs = stage(pairs).frame
    ignored_counts = (
        join_dimension(pairs.select("gid_a", "gid_b"), items_a, "gid_a")
        .join(items_b.hint("merge"), ["uid", "gid_b"])
        .filter("ignored_a OR ignored_b")
        .groupBy("gid_a", "gid_b")
        .count()
    )
    with_counts = pairs.join(ignored_counts.hint("merge"), ["gid_a", "gid_b"], "left")
    return with_counts.withColumn("users", F.expr("users + coalesce(count, 0)")).drop(
        "count"
    )


def find_similar_pairs(baskets: Baskets, min_cosine: float) -> DataFrame:
    """Return (gid_a, gid_b, users, dot, cosine) for every item pair with a cosine of at least `min_cosine`.

    An ignored item counts towards `users` but not towards any dot. In multi-page baskets such items are
    therefore excluded from the pair join, and looked up afterwards only for the resulting pairs.
    """
    join = _build_pair_join(
        baskets,
        _build_pair_join_input(
            baskets, f"x.norm > 0 AND (pages = 1 OR NOT {_IS_IGNORED})"
        ),
    )
    pairs = to_ordered_pairs(
        join.pairs(min_cosine), "count AS users", "total AS dot", "score AS cosine"
    )
    return baskets.named(
        _add_ignored_user_counts(pairs, baskets) if baskets.most_pages > 1 else pairs,
        "gid_a",
        "gid_b",
    )


def estimate_similar_pairs(
    baskets: Baskets, min_cosine: float, sample_users: int
) -> DataFrame:
    """Approximate `find_similar_pairs` for clicks at a bounded cost per item, returning (gid_a, gid_b, cosine).

    Each item samples the baskets of about `sample_users` of its users and weights them by the inverse sampling
    rate, which is unbiased. A pair is estimated from its less clicked item, which has the higher sampling rate.
    """
    require_at_least(1, sample_users=sample_users)
    sample_rate = f"least(1D, {sample_users} / audience)"
    is_sampled = f"pmod(xxhash64(uid, id), {1 << 40}) < {sample_rate} * {1 << 40}"
    weights = F.expr(
        f"zip_with(ids, audience, (id, audience) -> IF({is_sampled}, 1 / {sample_rate}, NULL))"
    )
    join = _build_pair_join(
        baskets,
        _build_pair_join_input(baskets).withColumns(
            {"takes": weights, "whole": F.lit(False)}
        ),
    )
    return baskets.named(
        to_ordered_pairs(join.pairs(min_cosine), "score AS cosine"), "gid_a", "gid_b"
    )


def diff_models(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two sets of neighbour lists, returning (gid, other, outcome, old_similarity, new_similarity)."""

    def to_score_map(lists: DataFrame, alias: str) -> DataFrame:
        return lists.selectExpr(
            "owner AS gid", f"map_from_arrays(ids, scores) AS {alias}"
        )

    zipped_sql = "map_zip_with(coalesce(old, map()), coalesce(new, map()), (id, a, b) -> struct(a AS was, b AS now))"
    outcome_sql = "CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        to_score_map(old, "old")
        .join(to_score_map(new, "new"), "gid", "full")
        .selectExpr("gid", f"explode({zipped_sql}) AS (other, sides)")
        .selectExpr("gid", "other", "sides.*")
        .filter(f"coalesce(abs(now - was) > {_SIMILARITY_TOLERANCE}, true)")
        .selectExpr(
            "gid",
            "other",
            f"{outcome_sql} AS outcome",
            "was AS old_similarity",
            "now AS new_similarity",
        )
    )


def apply_changes(model: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply `diff_models` output to (gid, other, similarity) rows as upserts and deletes. This is idempotent."""
    upserts = changes.filter("outcome != 'removed'").selectExpr(
        "gid", "other", "new_similarity AS similarity"
    )
    return model.join(changes.hint("merge"), ["gid", "other"], "left_anti").unionByName(
        upserts
    )
