"""Catalogue jobs: title tokenization, title embeddings and item similarity."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions import vectors
from shelfrank.functions.scalars import is_finite
from shelfrank.operators import titles
from shelfrank.operators.approximate_matching import similar_goods
from shelfrank.operators.clustering import cluster_vectors
from shelfrank.operators.cones import pruned_nearest
from shelfrank.operators.inverted_file import TRIAL_QUERIES
from shelfrank.operators.keywords import keyword_matches
from shelfrank.operators.new_words import find_new_words
from shelfrank.operators.ranking import explode_lists, explode_match_lists
from shelfrank.operators.staging import stage
from shelfrank.params import DEFAULTS, Params
from shelfrank.plans.steps import (
    load_encoder,
    load_matcher,
    load_segmenter,
    read_titles,
)
from shelfrank.session import run_concurrently
from shelfrank.sources.published import Outputs
from shelfrank.sources.tables import Source, read_table


def catalogue_snapshot(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Publish the ids and titles of both catalogues as one snapshot, quarantining rows with a null id."""
    outputs = Outputs(spark, output)
    info, channel = (
        read_table(spark, source, f"goods_{name}", checked=True).selectExpr(
            f"'{name}' AS catalogue", "*"
        )
        for name in ("info", "channel")
    )
    all_items = info.union(channel)
    item_titles = titles.select_titles(all_items, "catalogue")
    snapshot, _ = run_concurrently(
        spark,
        lambda: outputs.table("catalogue").replace(
            titles.find_title_conflicts(item_titles), partition_by=["catalogue"]
        ),
        lambda: outputs.table("catalogue_rejects").replace(
            all_items.filter("goods_id IS NULL")
        ),
    )
    return snapshot


def title_words(spark: SparkSession, source: Source) -> DataFrame:
    """Segment titles, which mostly contain no spaces, into dictionary words and remove stop words."""
    return load_segmenter(spark, source).cut(read_titles(spark, source))


def title_words_statistical(
    spark: SparkSession, source: Source, *, passes: int = 2
) -> DataFrame:
    """Segment titles into their most likely words, using context to resolve overlapping dictionary matches."""
    item_titles = stage(read_titles(spark, source)).frame
    word_lists = (
        read_table(spark, source, name) for name in ("word_dictionary", "stop_words")
    )
    return titles.statistical_segmenter(item_titles, *word_lists, passes).cut(
        item_titles
    )


def title_bigrams(spark: SparkSession, source: Source) -> DataFrame:
    """Tokenize titles into character bigrams, for catalogues that have no dictionary."""
    return titles.with_bigrams(
        read_titles(spark, source), read_table(spark, source, "stop_words")
    )


def title_vocabulary(spark: SparkSession, source: Source) -> DataFrame:
    """Count title words and flag those missing from the saved model's vocabulary, to decide when to retrain."""
    model_vocabulary = read_table(spark, source, "word_vectors").selectExpr(
        "word", "true AS known"
    )
    return (
        title_words(spark, source)
        .selectExpr("gid", "explode_outer(words) AS word")
        .filter("word IS NOT NULL")
        .groupBy("word")
        .agg(F.expr("count(*) AS occurrences"), F.expr("count(DISTINCT gid) AS goods"))
        .join(model_vocabulary, "word", "left")
        .selectExpr("word", "occurrences", "goods", "known IS NOT NULL AS in_model")
    )


def dictionary_new_words(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    shortest: int = 2,
    longest: int = 4,
    min_variety: int = 3,
    min_cohesion: float = 0.1,
) -> DataFrame:
    """Discover title words that segmentation splits into single characters, and publish the extended dictionary.

    Other jobs can read the result as their `word_dictionary` table, using the "published" format.
    """
    dictionary = read_table(spark, source, "word_dictionary")
    segmenter = titles.gap_segmenter(
        dictionary, read_table(spark, source, "stop_words")
    )
    new_words = stage(
        find_new_words(
            read_titles(spark, source),
            segmenter,
            shortest,
            longest,
            min_variety,
            min_cohesion,
        )
    ).frame
    Outputs(spark, output).table("word_dictionary").replace(
        dictionary.union(new_words.select("word"))
    )
    return new_words


def title_vectors(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Publish an embedding for each title: the mean of its word vectors from the saved model."""
    encoded = load_encoder(spark, source).encode(read_titles(spark, source))
    return Outputs(spark, output).table("title_vectors").replace(encoded)


def goods_channel_matches(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    params: Params = DEFAULTS,
) -> DataFrame:
    """Publish each item's top channel matches by title similarity."""
    matches = load_matcher(spark, source).match(
        read_titles(spark, source), params.list_size
    )
    return (
        Outputs(spark, output)
        .table("goods_channel_matches")
        .replace(explode_match_lists(matches))
    )


def title_keyword_matches(
    spark: SparkSession, source: Source, *, params: Params = DEFAULTS
) -> DataFrame:
    """Match items to channel items by shared rare keywords, including out-of-vocabulary words."""
    items = read_table(spark, source, "goods_info").selectExpr(
        "*", "false AS in_channel"
    )
    channel_items = read_table(spark, source, "goods_channel").selectExpr(
        "*", "true AS in_channel"
    )
    all_titles = titles.deduplicate_and_repartition_titles(
        titles.select_titles(items.union(channel_items), "in_channel")
    )
    return explode_match_lists(
        keyword_matches(load_segmenter(spark, source).cut(all_titles), params.list_size)
    )


def similar_goods_approx(
    spark: SparkSession,
    source: Source,
    *,
    count: int = 10,
    recall: float = 0.95,
    trial_queries: int = TRIAL_QUERIES,
) -> DataFrame:
    """Find items with similar titles across the whole catalogue using approximate nearest neighbour search."""
    item_vectors = (
        load_encoder(spark, source)
        .queries(read_titles(spark, source))
        .filter(vectors.is_nonzero("vector"))
    )
    return explode_lists(
        similar_goods(stage(item_vectors), count, recall, trial_queries),
        "gid",
        other="ids",
        score="scores",
    )


def title_clusters(
    spark: SparkSession, source: Source, *, output: str | None = None, themes: int = 50
) -> DataFrame:
    """Cluster the catalogue by title embedding, publish the centroids and return the cluster assignments."""
    encoded = (
        load_encoder(spark, source)
        .encode(read_titles(spark, source))
        .filter(vectors.is_nonzero("vector"))
    )
    assignments, centroids = cluster_vectors(
        encoded.select("gid", "title", "vector"), themes
    )
    Outputs(spark, output).table("theme_centres").replace(centroids)
    return assignments


def embedding_neighbours(
    spark: SparkSession, source: Source, *, count: int = 30, dimensions: int = 64
) -> DataFrame:
    """Find each item's exact cosine nearest neighbours from precomputed embeddings, skipping malformed vectors."""
    is_valid_sql = f"size(embedding) = {dimensions} AND forall(embedding, value -> {is_finite('value')})"
    items = stage(
        read_table(spark, source, "embeddings")
        .filter(is_valid_sql)
        .toDF("id", "vector")
    )
    queries = replace(
        items,
        frame=items.frame.selectExpr("id AS owner", "vector", "array(id) AS barred"),
    )
    neighbour_lists = pruned_nearest(queries, items, count).lists
    return explode_lists(neighbour_lists, "vec_id", other="ids", cosine="scores")
