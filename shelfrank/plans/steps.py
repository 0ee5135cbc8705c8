"""Loading and publishing steps shared by multiple jobs."""

import json
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.baskets import Baskets, build_baskets
from shelfrank.operators.blending import stage_lists
from shelfrank.operators.clicks import (
    select_valid_clicks,
    deduplicate_and_validate,
    select_invalid_records,
)
from shelfrank.operators.collaborative import (
    recommend_items,
    recommend_items_for_users,
    score_users,
)
from shelfrank.operators.content import TitleMatcher, top_matches_per_user, build_seeds
from shelfrank.operators.evaluation import held_out_pairs
from shelfrank.operators.interactions import count_interactions
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.similarity import (
    build_neighbour_lists,
    explode_neighbour_lists,
)
from shelfrank.operators.staging import Staged, stage_and_clean_shuffle
from shelfrank.operators.title_vectors import TitleEncoder, WordVectors
from shelfrank.operators.titles import (
    Segmenter,
    dictionary_segmenter,
    distinct_titles,
    select_titles,
    deduplicate_and_repartition_titles,
)
from shelfrank.params import Params, WordModelParams
from shelfrank.session import run_concurrently
from shelfrank.sources.files import create_file, read_file
from shelfrank.sources.published import Outputs, PublishedTable
from shelfrank.sources.serving_store import ServingStore
from shelfrank.sources.tables import Source, read_table

VECTORS_SCHEMA = "word string, occurrences bigint, vector array<float>"


def read_clicks(spark: SparkSession, source: Source) -> DataFrame:
    """Read the deduplicated, valid clicks from the key-value dump."""
    return select_valid_clicks(
        deduplicate_and_validate(read_table(spark, source, "click_store"))
    )


def read_requests(
    spark: SparkSession, source: Source, request_kind: str, arg_column: str
) -> DataFrame:
    """Read the logged requests of one kind as (request_id, `arg_column`)."""
    requests = read_table(spark, source, "store_requests").filter(
        f"request_kind = '{request_kind}'"
    )
    return requests.selectExpr("request_id", f"request_arg AS {arg_column}")


def read_test_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Read the distinct held-out clicks."""
    return held_out_pairs(read_table(spark, source, "test_clicks"))


def read_titles(
    spark: SparkSession, source: Source, catalogue: str = "goods_info"
) -> DataFrame:
    """Read the distinct (gid, title) pairs of a catalogue."""
    return distinct_titles(read_table(spark, source, catalogue))


def read_item_ids(spark: SparkSession, source: Source, catalogue: str) -> DataFrame:
    """Read the distinct `gid` values of a catalogue."""
    return select_titles(read_table(spark, source, catalogue)).select("gid").distinct()


def load_click_counts(spark: SparkSession, source: Source) -> Staged:
    """Load the click count for each user-item pair."""
    return count_interactions(read_clicks(spark, source))


def load_preference_counts(spark: SparkSession, source: Source) -> Staged:
    """Load the weighted interactions and aggregate them into counts."""
    return count_interactions(read_table(spark, source, "user_prefs"))


def load_preference_baskets(
    spark: SparkSession, source: Source, params: Params
) -> Baskets:
    """Build baskets from the weighted interactions."""
    return build_baskets(load_preference_counts(spark, source), params)


def load_segmenter(spark: SparkSession, source: Source) -> Segmenter:
    """Build a segmenter from the source's dictionary and stop words."""
    return dictionary_segmenter(
        read_table(spark, source, "word_dictionary"),
        read_table(spark, source, "stop_words"),
    )


def load_encoder(spark: SparkSession, source: Source) -> TitleEncoder:
    """Build a title encoder from the segmenter and the saved word model."""
    segmenter, word_model = run_concurrently(
        spark,
        lambda: load_segmenter(spark, source),
        lambda: WordVectors(read_table(spark, source, "word_vectors")),
    )
    return TitleEncoder(segmenter, word_model)


def load_matcher(spark: SparkSession, source: Source) -> TitleMatcher:
    """Build a title matcher for the channel catalogue using the saved word model."""
    return TitleMatcher(
        load_encoder(spark, source), read_titles(spark, source, "goods_channel")
    )


def read_clicked_titles(
    spark: SparkSession, source: Source, clicked_items: Staged
) -> DataFrame:
    """Read the distinct titles of `clicked_items`, since only those items can become seeds."""
    titles = select_titles(read_table(spark, source, "goods_info"))
    return deduplicate_and_repartition_titles(
        join_dimension(
            titles,
            clicked_items.frame.select("gid").distinct(),
            "gid",
            "left_semi",
            clicked_items.bytes,
        )
    )


@dataclass(frozen=True)
class ContentInputs:
    """Inputs to the final lists: click counts, collaborative recommendations and title matches of clicked items."""

    tallies: Staged
    picks: Staged
    matches: Staged
    params: Params

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        source: Source,
        params: Params,
        users: DataFrame | None = None,
    ) -> Self:
        """Process clicks and titles concurrently. If `users` is given, only those users get recommendations."""
        click_counts, matcher = run_concurrently(
            spark,
            lambda: load_click_counts(spark, source),
            lambda: load_matcher(spark, source),
        )
        recommendations, matches = run_concurrently(
            spark,
            lambda: stage_and_clean_shuffle(
                recommend_items(click_counts, params)
                if users is None
                else recommend_items_for_users(users, click_counts, params)
            ),
            lambda: stage_lists(
                matcher.match(
                    read_clicked_titles(spark, source, click_counts), params.list_size
                )
            ),
        )
        return cls(click_counts, recommendations, matches, params)

    def final_lists(self) -> DataFrame:
        """Return ranked lists of the channel items most similar to each user's collaborative recommendations."""
        return top_matches_per_user(
            build_seeds(self.picks, self.params.picks),
            self.matches,
            self.params.list_size,
        )


def quarantine_invalid_records(outputs: Outputs, validated: DataFrame) -> DataFrame:
    """Publish the records that failed validation, partitioned by reason, and return them."""
    return outputs.table("click_rejects").replace(
        select_invalid_records(validated), partition_by=["reason"]
    )


def word_model_table(outputs: Outputs) -> PublishedTable:
    """Return the table that the trained word model is published to."""
    return outputs.table("word_model", VECTORS_SCHEMA)


def get_serving_store(outputs: Outputs) -> ServingStore:
    """Return the output directory's serving store, which is shared by batch and streaming jobs."""
    return ServingStore(outputs.spark, f"{outputs.folder}/recommend_store")


def open_serving_store(outputs: Outputs, source: Source) -> ServingStore:
    """Open the serving store, initializing it from the input's `recommend_store` if nothing is published yet."""
    store = get_serving_store(outputs)
    if store.versions():
        store.take_over()
    else:
        store.replace(
            read_table(store.spark, source, "recommend_store").selectExpr(
                "*", "bigint(NULL) AS run_id"
            )
        )
    return store


def publish_entries(
    store: ServingStore, entries: Staged, run_id: int, latest_second: int
) -> None:
    """Upsert one run's (uid, recommendations) into the serving store.

    Conflicts are resolved by `run_id`, so an older run never overwrites a newer one. A `run_id` of 0 marks the run as
    the newest so far: its id becomes the greater of its latest click timestamp in seconds and the store's highest id.
    """
    run_id = run_id or max(latest_second, store.newest_run())
    store.upsert(
        replace(entries, frame=entries.frame.selectExpr("*", f"{run_id}L AS run_id")),
        rerun=True,
    )


def read_saved_recommendations(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read the user recommendations of the model published under `model_dir`."""
    return Outputs(spark, model_dir).table("user_picks").read()


def load_or_compute_recommendations(
    spark: SparkSession,
    source: Source,
    users: DataFrame,
    params: Params,
    model_dir: str,
) -> DataFrame:
    """Return recommendations for at least the `uid` values in `users`, from `model_dir` if set or else from clicks."""
    return (
        read_saved_recommendations(spark, model_dir)
        if model_dir
        else recommend_items_for_users(users, load_click_counts(spark, source), params)
    )


def publish_model(outputs: Outputs, baskets: Baskets, params: Params) -> DataFrame:
    """Publish the collaborative filtering model as `item_neighbours` and `user_picks`, and return the latter."""
    neighbours = build_neighbour_lists(baskets, params, ranked=True)
    recommendations, _ = run_concurrently(
        outputs.spark,
        lambda: outputs.table("user_picks").replace(
            score_users(baskets, neighbours, params)
        ),
        lambda: outputs.table("item_neighbours").replace(
            explode_neighbour_lists(baskets, neighbours.frame)
        ),
    )
    return recommendations


def read_saved_settings(table: PublishedTable) -> WordModelParams:
    """Read the settings used to train the table's word vectors."""
    return WordModelParams(
        **json.loads(
            read_file(table.spark, f"{table.versions()[-1].path}/_settings.json")
        )
    )


def save_vectors(
    table: PublishedTable, word_vectors: DataFrame, settings: WordModelParams
) -> DataFrame:
    """Publish trained word vectors with a `_settings.json` sidecar file, then read them back and return them."""

    def write_model(path: str) -> None:
        word_vectors.write.parquet(path)
        create_file(table.spark, f"{path}/_settings.json", json.dumps(asdict(settings)))

    table.publish(write_model)
    return table.read()
