"""Title embeddings computed from word vectors."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import vectors
from shelfrank.functions.arrays import flatten_values, list_lengths
from shelfrank.functions.dense import mean_vectors
from shelfrank.operators.joins import lookup_and_aggregate
from shelfrank.operators.nearest import VECTOR_ROW_BYTES
from shelfrank.operators.staging import Staged, collect_or_stage
from shelfrank.operators.titles import Segmenter
from shelfrank.params import TRAINING_DEFAULTS


class WordVectors:
    """A (word, vector) embedding table that is broadcast if small enough, and joined otherwise."""

    def __init__(self, embeddings: DataFrame):
        self._staged = self._shared = None
        table = collect_or_stage(
            embeddings.select("word", "vector"),
            VECTOR_ROW_BYTES,
            dimensions="max(size(vector))",
        )
        if isinstance(table, Staged):
            self._staged = table
            self.dimensions = (
                table.measures["dimensions"] or TRAINING_DEFAULTS.dimensions
            )
        else:
            self.dimensions = (
                int(list_lengths(table["vector"]).max(initial=0))
                or TRAINING_DEFAULTS.dimensions
            )
            matrix = flatten_values(table["vector"]).reshape(
                len(table), self.dimensions
            )
            self._shared = embeddings.sparkSession.sparkContext.broadcast(
                (table["word"].combine_chunks(), matrix)
            )

    def embed(self, sentences: DataFrame) -> DataFrame:
        """Replace `words` with `word_count`, `known_count` and `vector`.

        The vector is the sum of the in-vocabulary word vectors divided by the total word count, so
        out-of-vocabulary words reduce its magnitude. It is all zeros if no word is in the vocabulary.
        """
        other_cols = sentences.drop("words").columns
        if self._shared is None:
            sums_sql = (
                f"{vectors.weighted_vector_sum('vector', self.dimensions)} AS sums"
            )
            mean_sql = f"coalesce({vectors.divide_by_scalar('sums', 'size(words)')}, array_repeat(0D, {self.dimensions}))"
            return lookup_and_aggregate(
                sentences, "words", self._staged, "word", "count(*) AS known", sums_sql
            ).selectExpr(
                *other_cols,
                "size(words) AS word_count",
                "int(coalesce(known, 0)) AS known_count",
                f"{mean_sql} AS vector",
            )

        broadcast_model = self._shared

        @F.arrow_udf("word_count int, known_count int, vector array<double>")
        def average_vectors(words: pa.Array) -> pa.Array:
            return mean_vectors(words, *broadcast_model.value)

        # In a plain projection, this UDF shares its Python worker with the segmentation UDF.
        averaged = sentences.select(
            *other_cols, average_vectors("words").alias("_mean")
        )
        # The generator blocks predicate pushdown of later filters, which would duplicate the UDF call.
        return averaged.select(*other_cols, F.inline(F.array("_mean")))


@dataclass(frozen=True)
class TitleEncoder:
    """Encodes titles as vectors using a segmenter and word embeddings."""

    segmenter: Segmenter
    model: WordVectors

    def encode(self, titles: DataFrame) -> DataFrame:
        """Add `word_count`, `known_count` and `vector` to rows with a `title`."""
        return self.model.embed(self.segmenter.cut(titles))

    def queries(self, titles: DataFrame) -> DataFrame:
        """Encode titles as (owner, vector) queries for nearest-neighbour search."""
        return self.encode(titles).selectExpr("gid AS owner", "vector")

    def candidates(self, titles: DataFrame) -> DataFrame:
        """Encode titles as (id, vector) candidates for nearest-neighbour search."""
        return self.encode(titles).selectExpr("gid AS id", "vector")

    def word_sums(self, titles: DataFrame) -> DataFrame:
        """Sum the word vectors across all titles of each item, returning (via, sums)."""
        sums_sql = vectors.weighted_vector_sum(
            "vector", self.model.dimensions, "word_count"
        )
        return (
            self.encode(titles)
            .groupBy(F.expr("gid AS via"))
            .agg(F.expr(f"{sums_sql} AS sums"))
        )
