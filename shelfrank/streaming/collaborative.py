"""Streaming jobs that incrementally maintain the inputs to collaborative filtering."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.scalars import meets_threshold
from shelfrank.operators.baskets import decode_ids
from shelfrank.operators.clicks import select_valid_clicks
from shelfrank.operators.co_occurrence import BasketSizes, PairJoin
from shelfrank.operators.interactions import is_eligible_sql, filter_valid_interactions
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.ranking import top_k
from shelfrank.operators.similarity import to_ordered_pairs
from shelfrank.operators.staging import Staged, stage
from shelfrank.params import COSINE_DECIMALS, DEFAULTS, Params
from shelfrank.session import run_concurrently
from shelfrank.sources.published import Outputs
from shelfrank.sources.tables import Source, read_stream
from shelfrank.streaming.records import read_validated_stream
from shelfrank.streaming.runner import (
    BATCH_FILES,
    run_foreach_batch,
    lookup_previous_rows,
    key_bucket_sql,
    summed_table,
    open_upsert_table,
)


def stream_user_history(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    params: Params = DEFAULTS,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Maintain each user's eligibility and the items in their scoring history in `user_histories`.

    Per-user state is a count and the top-scoring rows, so it stays bounded however active the user is.
    """
    outputs = Outputs(spark, output)
    schema = """uid string, positive_rows bigint, legal boolean, used array<string>,
                strongest array<struct<weakness: double, gid: string>>"""
    table = open_upsert_table(
        outputs, "user_histories", schema, "uid", part=key_bucket_sql("uid")
    )

    def process_batch(batch: Staged, batch_id: int) -> None:
        top_by_user = top_k(
            batch.frame, ["uid"], "score DESC, gid", params.history
        ).groupBy("uid")
        new_items = top_by_user.agg(
            F.expr("collect_list(struct(-score AS weakness, gid)) AS arrived")
        )
        merge_expr = f"slice(sort_array(concat(coalesce(strongest, array()), arrived)), 1, {params.history})"
        eligible_expr = is_eligible_sql("positive_rows", params)
        updates = (
            new_items.join(batch.frame.groupBy("uid").count(), "uid")
            .join(lookup_previous_rows(table, batch_id, batch, "uid"), "uid", "left")
            .selectExpr(
                "uid",
                "coalesce(positive_rows, 0) + count AS positive_rows",
                f"{merge_expr} AS strongest",
            )
            .selectExpr(
                "uid",
                "positive_rows",
                f"{eligible_expr} AS legal",
                f"IF({eligible_expr}, sort_array(array_distinct(strongest.gid)), array()) AS used",
                "strongest",
            )
        )
        table.append(updates, batch_id)

    positive_prefs = (
        filter_valid_interactions(read_stream(spark, source, "user_prefs", batch_files))
        .filter("score > 0")
        .drop("event_time")
    )
    run_foreach_batch(positive_prefs, outputs, "user_histories", process_batch)
    return table.read().drop("strongest")


def _compute_item_deltas(
    batch_df: DataFrame, user_counts: Staged, user_items: DataFrame, params: Params
) -> Staged:
    """Return (uid, gid, stored, before, after) for the items of each user in the batch.

    `stored` is the delta to the persisted count; `before` and `after` are the clicks that count towards
    similarity. Users already over the limit have no rows, and those who exceed it in this batch have only
    their previous items, so no user has more rows than the limit.
    """
    clicks = batch_df.selectExpr("uid", "gid", "0L AS old", "1L AS new")
    return stage(
        join_dimension(
            clicks.union(user_items.selectExpr("uid", "gid", "clicks", "0L")),
            user_counts,
            "uid",
        )
        .filter(f"old > 0 OR total <= {params.max_prefs}")
        .groupBy("uid", "gid")
        .agg(
            F.expr(f"sum(IF(total <= {params.max_prefs}, new, -old)) AS stored"),
            F.expr(f"sum(IF({is_eligible_sql('earlier', params)}, old, 0)) AS before"),
            F.expr(
                f"sum(IF({is_eligible_sql('total', params)}, old + new, 0)) AS after"
            ),
        )
    )


def _compute_pair_deltas(changed: Staged) -> DataFrame:
    """Return the change in the co-occurrence count (`users`) of each item pair.

    With A and B as indicators of a user's items after and before the batch, a pair (x, y) changes by
    Ax Ay - Bx By = (Ax - Bx) Ay + Bx (Ay - By). The second form skips pairs of unchanged items.
    """
    audiences = changed.frame.groupBy("gid").agg(F.expr("2 * count(*) AS audience"))
    item_codes = stage(
        audiences.selectExpr("*", "monotonically_increasing_id() AS code")
    )
    item_expr = """struct(code, audience, nullif(sign(before), 0) AS before, nullif(sign(after), 0) AS after,
                     nullif(sign(after) - sign(before), 0) AS change)"""
    baskets = stage(
        join_dimension(changed.frame, item_codes, "gid")
        .groupBy("uid")
        .agg(F.expr(f"collect_list({item_expr}) AS basket")),
        items="2 * sum(size(basket))",
        cells="2 * sum(bigint(size(basket)) * size(basket))",
        longest="max(size(basket))",
    )
    weighted_baskets = baskets.frame.selectExpr(
        "basket.code AS ids",
        "basket.audience",
        "array_repeat(1D, size(basket)) AS norm",
        "stack(2, basket.change, basket.after, basket.before, basket.change) AS (takes, gives)",
    )
    pair_deltas = (
        PairJoin(weighted_baskets, BasketSizes(**baskets.measures))
        .pairs(floor=None)
        .filter("total != 0")
    )
    return decode_ids(
        to_ordered_pairs(pair_deltas, "bigint(total) AS users"),
        item_codes,
        "gid_a",
        "gid_b",
    ).selectExpr(
        "least(gid_a, gid_b) AS gid_a", "greatest(gid_a, gid_b) AS gid_b", "users"
    )


def stream_item_cosine(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    params: Params = DEFAULTS,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Maintain the counts for item cosine similarity, retracting users who exceed the activity limit.

    Each batch appends its deltas to `pair_users` and `goods_clicks`. Cosines are computed at read time,
    since one click on an item changes the cosine of all its pairs.
    """
    outputs = Outputs(spark, output)
    open_user_table = partial(summed_table, outputs, part=key_bucket_sql("uid"))
    user_clicks = open_user_table("user_clicks", "uid string, clicks bigint", "uid")
    user_goods = open_user_table(
        "user_goods", "uid string, gid string, clicks bigint", "uid", "gid"
    )
    goods_clicks = summed_table(
        outputs, "goods_clicks", "gid string, visits bigint, clicks bigint", "gid"
    )
    pair_users = summed_table(
        outputs,
        "pair_users",
        "gid_a string, gid_b string, users bigint",
        "gid_a",
        "gid_b",
    )

    def process_batch(batch: Staged, batch_id: int) -> None:
        user_counts = stage(
            batch.frame.groupBy("uid")
            .agg(F.expr("count(*) AS added"))
            .join(
                lookup_previous_rows(user_clicks, batch_id, batch, "uid"), "uid", "left"
            )
            .selectExpr(
                "uid",
                "added",
                "coalesce(clicks, 0) AS earlier",
                "coalesce(clicks, 0) + added AS total",
            )
        )
        item_deltas = _compute_item_deltas(
            batch.frame,
            user_counts,
            lookup_previous_rows(user_goods, batch_id, batch, "uid"),
            params,
        )
        click_deltas = item_deltas.frame.selectExpr(
            "gid", "0L AS visits", "after - before AS clicks"
        )
        by_item = click_deltas.union(batch.frame.selectExpr("gid", "1L", "0L")).groupBy(
            "gid"
        )
        writes = (
            (pair_users, _compute_pair_deltas(item_deltas)),
            (
                goods_clicks,
                by_item.agg(
                    F.expr("sum(visits) AS visits"), F.expr("sum(clicks) AS clicks")
                ),
            ),
            (
                user_goods,
                item_deltas.frame.filter("stored != 0").selectExpr(
                    "uid", "gid", "stored AS clicks"
                ),
            ),
            (user_clicks, user_counts.frame.selectExpr("uid", "added AS clicks")),
        )
        run_concurrently(
            spark, *(partial(table.append, df, batch_id) for table, df in writes)
        )

    clicks = select_valid_clicks(
        read_validated_stream(spark, source, batch_files)
    ).select("uid", "gid")
    run_foreach_batch(clicks, outputs, "pair_users", process_batch)

    norms = stage(
        goods_clicks.read().filter(f"visits >= {params.min_visits}").drop("visits")
    )
    pairs = pair_users.read()
    for side in "ab":
        pairs = join_dimension(
            pairs,
            norms.frame.toDF(f"gid_{side}", f"norm_{side}"),
            f"gid_{side}",
            most_bytes=norms.bytes,
        )
    cosines = pairs.selectExpr(
        "gid_a", "gid_b", "users", "users / sqrt(double(norm_a) * norm_b) AS cosine"
    )
    return cosines.filter(meets_threshold("cosine", params.min_cosine, COSINE_DECIMALS))
