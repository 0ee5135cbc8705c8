"""Aggregate interaction counts into one basket per user, the input to both item similarity and user scoring."""

from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.pairs import PROFILE_FIELDS
from shelfrank.operators.co_occurrence import BasketSizes
from shelfrank.operators.interactions import (
    compute_item_norms,
    with_history_flags,
    with_eligibility,
)
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.staging import Staged, stage
from shelfrank.params import Params
from shelfrank.session import Limit, compute_chunk_count, compute_task_count

# Bytes per item for its code and norm.
_NORM_BYTES = 16


@dataclass(frozen=True)
class Baskets:
    """Each eligible user's items as staged rows of (uid, page, pages, items). Nearly all baskets have one page.

    Each item is a struct of: its `code`; `weight`, the sum of the user's distinct scores for it; `varied`, whether
    it has multiple scores; `scores`, those multiple scores (single-page baskets only); `used`; `abandoned`; and the
    profile fields listed in `carried`, including `audience` and `norm`, which is 0 for an ineligible item.
    If items can have multiple scores, `paged_scores` holds those of multi-page baskets as rows of (uid, good, score).

    Codes are integers that preserve the sort order of item ids and are much cheaper to shuffle and compare. `goods`
    is the lookup table between the two.
    """

    frame: DataFrame
    goods: Staged
    sizes: BasketSizes
    most_pages: int
    carried: tuple[str, ...]
    one_score: bool
    paged_scores: DataFrame | None

    def items(self) -> DataFrame:
        """Explode the baskets into one row per user and item, with the item's fields as columns."""
        return self.frame.selectExpr("uid", "inline(items)")

    def small_profiles(self) -> pa.Table | None:
        """Collect item profiles keyed by code as `id`: all fields, only the norm, or None, as the broadcast limit allows."""
        if _NORM_BYTES * self.goods.rows > Limit.BROADCAST_BYTES.of(
            self.frame.sparkSession
        ):
            return None
        return self.goods.frame.selectExpr(
            "code AS id",
            *(["norm"] if self.carried == PROFILE_FIELDS else PROFILE_FIELDS),
        ).toArrow()

    def of_users(self, users: DataFrame) -> "Baskets":
        """Filter to the baskets whose `uid` appears in `users`."""
        return replace(
            self,
            frame=join_dimension(
                self.frame, users.select("uid").distinct(), "uid", "left_semi"
            ),
        )

    def named(self, df: DataFrame, *columns: str) -> DataFrame:
        """Decode the item codes in `columns` back to item ids."""
        return decode_ids(df, self.goods, *columns)


def build_id_codes(df: DataFrame) -> Staged:
    """Build a (gid, code) lookup table. Codes preserve id order and use the narrowest integer type that fits."""
    sorted_ids = df.select("gid").distinct().orderBy("gid")
    codes = stage(
        sorted_ids.selectExpr("gid", "monotonically_increasing_id() AS code"),
        last="max(code)",
    )
    code_type = (
        "smallint"
        if codes.measures["last"] < 1 << 15
        else "int" if codes.measures["last"] < 1 << 31 else "bigint"
    )
    return replace(
        codes, frame=codes.frame.selectExpr("gid", f"{code_type}(code) AS code")
    )


def decode_ids(df: DataFrame, id_codes: Staged, *columns: str) -> DataFrame:
    """Replace the codes in `columns` with item ids, using the (gid, code) lookup table `id_codes`."""
    output_columns = df.columns
    for column in columns:
        lookup = id_codes.frame.selectExpr(
            f"code AS {column}", f"gid AS id_of_{column}"
        )
        df = join_dimension(df, lookup, column, most_bytes=id_codes.bytes, reread=False)
    return df.selectExpr(
        *(
            f"id_of_{name} AS {name}" if name in columns else name
            for name in output_columns
        )
    )


def _profiles(interactions: DataFrame, single_score: bool) -> DataFrame:
    """Extend `compute_item_norms` with statistics that bound an item's dot products, and its longest basket's `pages`."""
    magnitude = "IF(legal, abs(score), 0)"
    if single_score:
        stats = (
            f"sum({magnitude}) AS bulk",
            f"max({magnitude}) AS peak",
            f"sum({magnitude} * {magnitude}) AS mass",
        )
        return compute_item_norms(interactions, *stats, "max(pages) AS pages")
    per_user = compute_item_norms(
        interactions, f"sum({magnitude}) AS size", by=("gid", "uid", "pages")
    )
    sums = [f"sum({name}) AS {name}" for name in ("visits", "legal_rows", "norm")]
    stats = (
        "sum(size) AS bulk",
        "max(size) AS peak",
        "sum(size * size) AS mass",
        "max(pages) AS pages",
    )
    return per_user.groupBy("gid").agg(*map(F.expr, [*sums, *stats]))


def _encode_items(profiles: DataFrame, params: Params, like: Baskets | None) -> Staged:
    """Assign each item a code and stage (gid, code) with the item's profile."""
    norm_sql = f"IF(visits >= {params.min_visits}, norm, 0D) AS norm"
    items = profiles.selectExpr(
        "gid",
        norm_sql,
        "legal_rows AS audience",
        "bulk",
        "peak",
        "mass",
        "pages AS most_pages",
    )
    if like:
        items = join_dimension(
            items,
            like.goods.frame.select("gid", "code"),
            "gid",
            most_bytes=like.goods.bytes,
        )
    else:
        items = items.orderBy("gid").selectExpr(
            "*", "monotonically_increasing_id() AS code"
        )
    return stage(items, most_pages="max(most_pages)")


def _sum_non_positive_scores(df: DataFrame) -> DataFrame:
    """Sum each item's non-positive scores in a multi-page basket into one row, with their count as `kinds`.

    The number of such scores is unbounded, so they are pre-aggregated rather than shuffled to their basket's task.
    """
    is_unbounded = "pages > 1 AND score <= 0"
    group_columns = df.drop("score", "copies", "kinds").columns
    aggregates = (F.sum(name).alias(name) for name in ("score", "copies", "kinds"))
    sums = df.filter(is_unbounded).groupBy(*group_columns).agg(*aggregates)
    return df.filter(f"NOT ({is_unbounded})").unionByName(sums)


def _aggregate_basket_items(
    df: DataFrame, profile_fields: tuple[str, ...], single_score: bool
) -> DataFrame:
    if single_score:
        return df.selectExpr(
            "*",
            "score AS weight",
            "false AS varied",
            "CAST(array() AS array<double>) AS scores",
        )
    return df.groupBy("uid", "page", "pages", "gid", *profile_fields).agg(
        F.expr("sum(score) AS weight"),
        F.expr("sum(kinds) > 1 AS varied"),
        F.expr(
            "IF(count(*) > 1 AND pages = 1, collect_list(score), array()) AS scores"
        ),
        F.expr("max(used) AS used"),
        F.expr("max(abandoned) AS abandoned"),
    )


def build_baskets(
    interaction_counts: Staged,
    params: Params,
    history_decimals: int | None = None,
    like: Baskets | None = None,
) -> Baskets:
    """Build baskets for eligible users. If `like` is given, reuse its item codes, which must cover every item."""
    spark = interaction_counts.frame.sparkSession
    single_score = interaction_counts.measures["one_score"]
    interactions = with_eligibility(interaction_counts, params)
    item_profiles = _encode_items(_profiles(interactions, single_score), params, like)
    profile_fields = (
        PROFILE_FIELDS
        if item_profiles.bytes > Limit.BROADCAST_BYTES.of(spark)
        else ("audience", "norm")
    )
    max_pages = item_profiles.measures["most_pages"]
    paged_scores = None
    encoded = join_dimension(
        interactions.filter("legal"), item_profiles, "gid"
    ).selectExpr(
        "uid", "pages", "code AS gid", *profile_fields, "score", "copies", "1L AS kinds"
    )
    if max_pages > 1 and not single_score:
        encoded = stage(encoded).frame
        profile_struct = f"struct(gid AS code, {', '.join(profile_fields)}) AS good"
        paged_scores = encoded.filter("pages > 1").selectExpr(
            "uid", profile_struct, "score"
        )
        encoded = _sum_non_positive_scores(encoded)

    num_tasks = compute_task_count(
        spark,
        compute_chunk_count(
            spark, interaction_counts.rows, 4 * Limit.TASK_ROWS.of(spark)
        ),
    )
    # Replicate a user's positive-score rows, which are few, to every page so that each derives the same history.
    replicated = (
        encoded.selectExpr("*", "pmod(hash(gid), pages) AS home")
        .selectExpr(
            "*", "explode(IF(score > 0, sequence(0, pages - 1), array(home))) AS page"
        )
        .repartition(num_tasks, "uid", "page")
    )
    flagged = with_history_flags(
        replicated, "uid, page", params, history_decimals
    ).filter("page = home")
    item_struct = f"struct(gid AS code, weight, varied, scores, used, abandoned, {', '.join(profile_fields)})"
    by_page = _aggregate_basket_items(flagged, profile_fields, single_score).groupBy(
        "uid", "page", "pages"
    )
    staged = stage(
        by_page.agg(F.expr(f"collect_list({item_struct}) AS items")),
        items="sum(size(items))",
        cells="sum(bigint(size(items)) * size(items) * pages)",
        longest="max(bigint(size(items)) * pages)",
    )
    return Baskets(
        staged.frame,
        item_profiles,
        BasketSizes(**staged.measures),
        max_pages,
        profile_fields,
        single_score,
        paged_scores,
    )
