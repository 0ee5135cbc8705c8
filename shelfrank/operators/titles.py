"""Extraction and word segmentation of catalogue titles."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import words
from shelfrank.functions.arrays import apply_in_slices
from shelfrank.functions.words import (
    FIRST_HAN,
    LAST_HAN,
    cut_likeliest,
    cut_longest,
    word_lengths_by_first_char,
)
from shelfrank.operators.joins import join_dimension, lookup_and_aggregate
from shelfrank.operators.staging import (
    Staged,
    collect_or_stage,
    repartition_evenly,
    stage,
)
from shelfrank.params import require_at_least

# Size budget per word list entry, enough for all but unusually long ones.
_ENTRY_BYTES = 256
# Number of runs converted to Python objects at a time, since those take many times more memory than Arrow data.
_RUNS_PER_SLICE = 1 << 12


def select_titles(catalogue: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` and (gid, title) from catalogue rows with a non-null id. Null titles become empty strings."""
    valid_rows = catalogue.filter("goods_id IS NOT NULL")
    return valid_rows.selectExpr(
        *columns, "goods_id AS gid", "coalesce(title, '') AS title"
    )


def deduplicate_and_repartition_titles(titles: DataFrame) -> DataFrame:
    """Deduplicate (gid, title) rows and repartition them evenly for segmentation."""
    return repartition_evenly(titles.distinct(), "gid", "title")


def distinct_titles(catalogue: DataFrame) -> DataFrame:
    """Return a catalogue's distinct (gid, title) rows, repartitioned for segmentation."""
    return deduplicate_and_repartition_titles(select_titles(catalogue))


def find_title_conflicts(catalogues: DataFrame) -> DataFrame:
    """Count the `copies` of each (catalogue, gid, title), and flag it as `conflicting` if the item has other titles."""
    titles = stage(
        catalogues.groupBy("catalogue", "gid", "title").agg(
            F.expr("count(*) AS copies")
        )
    )
    conflicts = titles.frame.groupBy("catalogue", "gid").count().filter("count > 1")
    return join_dimension(
        titles.frame, conflicts, ["catalogue", "gid"], "left", titles.bytes
    ).selectExpr(
        "catalogue", "gid", "title", "copies", "count IS NOT NULL AS conflicting"
    )


def _normalize_word_list(word_list: DataFrame, kind: str) -> DataFrame:
    """Lowercase and trim a word list, returning its non-empty entries as (text, kind)."""
    return word_list.selectExpr(
        f"trim({words.ascii_lower('word')}) AS text", f"'{kind}' AS kind"
    ).filter("text != ''")


class Segmenter:
    """Segments titles into words using a lookup table whose `text` column holds title substrings.

    `prepare` converts table rows into (stop words, *args), and `segment_run(run, *args)` segments one run
    of Han characters. A table within the broadcast limit is prepared once and broadcast. A larger one is
    joined on each title's candidate substrings, and the title is segmented using only its matching rows.
    """

    def __init__(
        self,
        table: DataFrame,
        prepare: Callable[[list[dict]], tuple],
        segment_run: Callable,
    ):
        self._prepare = prepare
        self._cut_run = segment_run
        self._staged = self._shared = None
        rows = collect_or_stage(table, _ENTRY_BYTES, longest="max(length(text))")
        if isinstance(rows, Staged):
            self._staged = rows
        else:
            self._shared = table.sparkSession.sparkContext.broadcast(
                prepare(rows.to_pylist())
            )

    def cut(self, titles: DataFrame) -> DataFrame:
        """Segment `title` and add its words, in order and without stop words, as `words`."""
        broadcast_model = self._shared
        prepare = self._prepare
        segment_run = self._cut_run

        def segment_title(runs: list[str], stop_words: set[str], *args) -> list[str]:
            tokens = []
            for run in runs:
                tokens += (
                    segment_run(run, *args)
                    if FIRST_HAN <= run[0] <= LAST_HAN
                    else [run]
                )
            return [word for word in tokens if word not in stop_words]

        def segment_slice(runs: pa.Array, rows: pa.Array | None = None) -> pa.Array:
            models = (
                [broadcast_model.value] * len(runs)
                if rows is None
                else map(prepare, rows.to_pylist())
            )
            pairs = zip(runs.to_pylist(), models, strict=True)
            return pa.array(
                [segment_title(title, *model) for title, model in pairs],
                pa.list_(pa.string()),
            )

        @F.arrow_udf("array<string>")
        def segment_with_broadcast(runs: pa.Array) -> pa.Array:
            return apply_in_slices(segment_slice, _RUNS_PER_SLICE, runs)

        @F.arrow_udf("array<string>")
        def segment_with_matches(runs: pa.Array, rows: pa.Array) -> pa.Array:
            return apply_in_slices(segment_slice, _RUNS_PER_SLICE, runs, rows)

        runs = F.expr(words.runs("title"))
        if broadcast_model:
            return titles.withColumn("words", segment_with_broadcast(runs))
        candidates_sql = words.candidate_words(
            "title", self._staged.measures["longest"]
        )
        matches_sql = (
            f"collect_list(struct({', '.join(self._staged.frame.columns)})) AS own_rows"
        )
        matched = lookup_and_aggregate(
            titles,
            candidates_sql,
            stage(self._staged.frame.distinct()),
            "text",
            matches_sql,
        )
        return matched.withColumn(
            "words", segment_with_matches(runs, F.expr("nvl(own_rows, array())"))
        ).drop("own_rows")


def _texts_of_kind(rows: list[dict], kind: str) -> set[str]:
    return {row["text"] for row in rows if row["kind"] == kind}


def _prepare_dictionary(rows: list[dict]) -> tuple:
    vocabulary = _texts_of_kind(rows, "word")
    return (
        _texts_of_kind(rows, "stop"),
        vocabulary,
        word_lengths_by_first_char(vocabulary),
    )


def _prepare_language_model(rows: list[dict]) -> tuple:
    unigram_probs = {row["text"]: row["share"] for row in rows if row["kind"] == "word"}
    bigram_rows = (row for row in rows if row["kind"] == "pair")
    bigram_probs = {
        (row["before"], row["text"][len(row["before"]) :]): row["share"]
        for row in bigram_rows
    }
    return (
        _texts_of_kind(rows, "stop"),
        unigram_probs,
        bigram_probs,
        word_lengths_by_first_char(unigram_probs),
    )


def dictionary_segmenter(dictionary: DataFrame, stop_words: DataFrame) -> Segmenter:
    """Build a segmenter that uses forward maximum matching. Both DataFrames need a `word` column."""
    table = _normalize_word_list(dictionary, "word").union(
        _normalize_word_list(stop_words, "stop")
    )
    return Segmenter(table, _prepare_dictionary, cut_longest)


def gap_segmenter(dictionary: DataFrame, stop_words: DataFrame) -> Segmenter:
    """Build a segmenter whose `words` are the spans that `dictionary_segmenter` splits into single characters.

    See `loose_stretches` for the output format.
    """

    def prepare(rows: list[dict]) -> tuple:
        stop_set, vocabulary, lengths = _prepare_dictionary(rows)
        return set(), vocabulary, lengths, stop_set

    table = _normalize_word_list(dictionary, "word").union(
        _normalize_word_list(stop_words, "stop")
    )
    return Segmenter(table, prepare, words.loose_stretches)


def _fit_language_model(segmented_runs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Estimate unigram and conditional bigram probabilities from the `words` column.

    Every vocabulary entry gets a pseudocount of 0.5 so that none has zero probability. Bigram counts are
    discounted by 1 so that a segmentation cannot reinforce itself.
    """
    tokens = segmented_runs.selectExpr(
        "posexplode_outer(words) AS (position, text)", "words"
    )
    counts = stage(
        tokens.groupBy(F.expr("get(words, position - 1) AS before"), "text").count(),
        uses="sum(count)",
    )
    unigrams = (
        counts.frame.selectExpr("text", "double(count) AS count")
        .union(vocabulary.selectExpr("text", "0.5D"))
        .groupBy("text")
        .agg(F.expr(f"sum(count) / {counts.measures['uses'] + 1} AS share"))
        .selectExpr("text", "'word' AS kind", "share")
    )
    totals = (
        counts.frame.selectExpr("text AS before", "count")
        .groupBy("before")
        .agg(F.expr("sum(count) AS total"))
    )
    bigrams = join_dimension(
        counts.frame.filter("count > 1"), totals, "before", most_bytes=counts.bytes
    ).selectExpr(
        "concat(before, text) AS text",
        "'pair' AS kind",
        "(count - 1) / total AS share",
        "before",
    )
    return bigrams.unionByName(unigrams, allowMissingColumns=True)


def statistical_segmenter(
    titles: DataFrame, dictionary: DataFrame, stop_words: DataFrame, passes: int
) -> Segmenter:
    """Build a segmenter that picks the most probable segmentation under a bigram model trained on `titles`.

    The first pass fits on longest-match segmentations. Each later pass refits on the current model's output
    (Viterbi training), which shifts probability away from entries that only straddle two real words.
    """
    require_at_least(1, passes=passes)
    stop_list = _normalize_word_list(stop_words, "stop")
    vocabulary = (
        _normalize_word_list(dictionary.union(stop_words), "word")
        .filter(words.is_han("text"))
        .distinct()
    )
    han_runs = titles.selectExpr(f"explode({words.runs('title')}) AS title").filter(
        words.is_han("title")
    )
    model = _fit_language_model(
        Segmenter(vocabulary, _prepare_dictionary, cut_longest).cut(han_runs),
        vocabulary,
    )
    for _ in range(passes - 1):
        model = _fit_language_model(
            Segmenter(model, _prepare_language_model, cut_likeliest).cut(han_runs),
            vocabulary,
        )
    return Segmenter(
        model.unionByName(stop_list, allowMissingColumns=True),
        _prepare_language_model,
        cut_likeliest,
    )


def with_bigrams(titles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add `tokens`: overlapping Han character bigrams and whole non-Han words, with stop words removed."""
    stop_list = collect_or_stage(
        _normalize_word_list(stop_words, "stop").drop("kind").distinct(), _ENTRY_BYTES
    )
    tokenized = titles.selectExpr("*", f"{words.bigrams('title')} AS found")
    if isinstance(stop_list, Staged):
        matched = lookup_and_aggregate(
            tokenized, "found", stop_list, "text", "collect_set(text) AS stops"
        )
        filter_sql = "filter(found, token -> array_contains(stops, token) IS NOT TRUE)"
        return matched.selectExpr(*titles.columns, f"{filter_sql} AS tokens")
    remover = StopWordsRemover(inputCol="found", outputCol="tokens", caseSensitive=True)
    return (
        remover.setStopWords(stop_list["text"].unique().to_pylist())
        .transform(tokenized)
        .drop("found")
    )
