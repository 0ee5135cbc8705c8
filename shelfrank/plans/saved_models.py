"""Jobs that save and reuse a collaborative filtering model, so that later runs do not have to rebuild it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import collaborative, serving, similarity
from shelfrank.operators.baskets import build_baskets
from shelfrank.operators.blending import stage_lists
from shelfrank.operators.clicks import LATEST_SECOND_SQL
from shelfrank.operators.evaluation import recall_precision, user_outcomes, with_hits
from shelfrank.operators.interactions import count_interactions
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.ranking import explode_user_lists
from shelfrank.operators.staging import stage
from shelfrank.params import DEFAULTS, Params, require_at_least
from shelfrank.plans import steps
from shelfrank.session import run_concurrently
from shelfrank.sources.published import Outputs
from shelfrank.sources.tables import Source


def _build_user_report(
    requests: DataFrame, test_pairs: DataFrame, picks: DataFrame
) -> DataFrame:
    user_events = (
        requests.filter("uid IS NOT NULL")
        .selectExpr("uid", "true AS asks")
        .union(test_pairs.selectExpr("uid", "false"))
    )
    user_counts = user_events.groupBy("uid").agg(
        F.expr("count_if(asks) AS requests"), F.expr("count_if(NOT asks) AS relevant")
    )
    ranked_list = F.expr("sort_array(collect_list(struct(rank, gid, score))) AS list")
    user_lists = (
        with_hits(picks, test_pairs)
        .groupBy("uid")
        .agg(ranked_list, F.expr("count_if(hit) AS hits"))
    )
    return user_counts.join(user_lists, "uid", "left").selectExpr(
        "uid",
        "requests",
        "list.gid AS gids",
        "list.score AS scores",
        "relevant",
        "coalesce(hits, 0) AS hits",
    )


def cf_saved_model_job(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    params: Params = DEFAULTS,
    model: str = "",
) -> DataFrame:
    """Train and save the click model, then serve requests and evaluate using only the saved model.

    Publishes `predictions` and `model_quality`, and returns the recommendations and hit count of every user with a
    request or a held-out click. If `model` is set to the output directory of an earlier run, no training clicks are
    read and nothing is rebuilt.
    """
    outputs = Outputs(spark, output)
    if not model:
        steps.publish_model(
            outputs,
            build_baskets(steps.load_click_counts(spark, source), params),
            params,
        )
    picks = steps.read_saved_recommendations(spark, model or outputs.folder)
    requests = steps.read_requests(spark, source, "predict", "uid")
    test_pairs = steps.read_test_pairs(spark, source)
    run_concurrently(
        spark,
        lambda: outputs.table("predictions").replace(
            collaborative.join_recommendations_to_requests(requests, picks)
        ),
        lambda: outputs.table("model_quality").replace(
            recall_precision(user_outcomes(picks, test_pairs))
        ),
    )
    return _build_user_report(requests, test_pairs, picks)


def _save_previous_day_model(
    outputs: Outputs, clicks: DataFrame, is_latest_day: Column, params: Params
) -> None:
    baskets = build_baskets(count_interactions(clicks.filter(~is_latest_day)), params)
    neighbours = similarity.normalize_by_max(
        similarity.find_nearest_items(baskets, params)
    )
    outputs.table("item_neighbours").replace(
        similarity.explode_neighbour_lists(baskets, neighbours)
    )


def recommend_from_saved_model_job(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    params: Params = DEFAULTS,
    clicks: str = "",
    model: str = "",
    run_id: int = 0,
) -> DataFrame:
    """Refresh recommendations for the latest day's active users, including new users, with the previous day's model.

    `clicks` and `model` are the output directories containing the `clicks` and `item_neighbours` tables. If either is
    omitted, its table is first written under `output`. Returns the refreshed lists, read back from the serving store.
    """
    require_at_least(0, run_id=run_id)
    outputs = Outputs(spark, output)
    if not clicks:
        outputs.table("clicks").replace(steps.read_clicks(spark, source))
    history = Outputs(spark, clicks or outputs.folder).table("clicks").read()
    latest_day, latest_second = history.selectExpr(
        "date(max(event_time))", LATEST_SECOND_SQL
    ).first()
    is_latest_day = F.coalesce(
        F.expr("date(event_time)") == F.lit(latest_day), F.lit(False)
    )
    if not model:
        _save_previous_day_model(outputs, history, is_latest_day, params)
    neighbours = Outputs(spark, model or outputs.folder).table("item_neighbours").read()

    active_users = history.filter(is_latest_day).select("uid").distinct()
    click_counts, matcher = run_concurrently(
        spark,
        lambda: count_interactions(
            join_dimension(history, active_users, "uid", "left_semi")
        ),
        lambda: steps.load_matcher(spark, source),
    )
    picks = stage(
        collaborative.recommend_from_neighbours(click_counts, neighbours, params)
    )
    matches = stage_lists(
        matcher.match(steps.read_clicked_titles(spark, source, picks), params.list_size)
    )
    entries = stage(
        serving.to_entries(
            steps.ContentInputs(click_counts, picks, matches, params).final_lists()
        )
    )
    store = steps.open_serving_store(outputs, source)
    steps.publish_entries(store, entries, run_id, latest_second or 0)
    return explode_user_lists(serving.from_entries(store.look_up(entries)))
