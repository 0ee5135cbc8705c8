"""Collocation mining: find phrases whose left and right parts are strongly associated at every split point."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.chunk_dictionary import ChunkDictionary
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.ranking import top_k
from shelfrank.operators.staging import Staged
from shelfrank.params import require_at_least
from shelfrank.session import Limit

MAX_SCORE = 1_000_000

_RANK_ORDER = "score DESC, a DESC, phrase"


def _scored(counts: list[Staged], size: int) -> DataFrame:
    """Return (lang, phrase, a, score, l, r) for phrases of `size` words, using each one's lowest-scoring split."""
    phrases = counts[size - 1].frame.withColumnRenamed("count", "a")
    split_exprs = []
    for split in range(1, size):
        for count_col, signed_length in (
            (f"l{split}", split),
            (f"r{split}", split - size),
        ):
            subphrases = counts[abs(signed_length) - 1]
            phrases = phrases.withColumn(
                "part", F.substring_index("phrase", " ", signed_length)
            )
            lookup = subphrases.frame.selectExpr(
                "lang", "phrase AS part", f"count AS {count_col}"
            )
            phrases = join_dimension(
                phrases,
                lookup,
                ["lang", "part"],
                most_bytes=subphrases.bytes,
                reread=False,
            )
        score = f"(CAST(a AS DECIMAL(38)) * a * {MAX_SCORE}) DIV (CAST(l{split} AS DECIMAL(38)) * r{split})"
        split_exprs.append(
            f"struct({score} AS score, {split} AS cut, l{split} AS l, r{split} AS r)"
        )
    return phrases.selectExpr(
        "lang",
        "phrase",
        "a",
        f"inline(array(array_min(array({', '.join(split_exprs)}))))",
    ).drop("cut")


def _drop_nested_phrases(
    scored: DataFrame, longer_phrases: Staged, size: int, nested_percent: int
) -> DataFrame:
    """Drop phrases contained in a longer phrase that has at least `nested_percent` percent of their count.

    Checking one-word extensions is sufficient: any longer phrase contains one that is at least as frequent.
    """
    subphrase_expr = f"explode(array(substring_index(phrase, ' ', {size}), substring_index(phrase, ' ', -{size}))) AS phrase"
    extension_counts = (
        longer_phrases.frame.selectExpr("lang", "count", subphrase_expr)
        .groupBy("lang", "phrase")
        .agg(F.expr("max(count) AS host"))
    )
    joined = join_dimension(
        scored,
        extension_counts,
        ["lang", "phrase"],
        "left",
        2 * longer_phrases.bytes,
        reread=False,
    )
    return joined.filter(f"host IS NULL OR 100 * host < {nested_percent} * a").drop(
        "host"
    )


def _best(scored: DataFrame, max_rows: int, top: int) -> DataFrame:
    """Return the `top` phrases per language from an input of at most `max_rows` rows.

    Runs a multi-stage top-k over hash buckets so that no single task has to sort an entire large language.
    """
    rows_per_bucket = max(Limit.TASK_ROWS.of(scored.sparkSession), 4 * top)
    while max_rows > rows_per_bucket:
        num_buckets = math.ceil(max_rows / rows_per_bucket)
        scored = top_k(
            scored,
            ["lang", f"pmod(hash(phrase, {num_buckets}), {num_buckets})"],
            _RANK_ORDER,
            top,
        ).drop("rank")
        max_rows = num_buckets * top
    return top_k(scored, ["lang"], _RANK_ORDER, top)


def rank_phrases(
    counts: list[Staged], top: int = 2000, nested_percent: int = 50
) -> DataFrame:
    """Score and rank the output of `ChunkDictionary.frequent_phrases` as described in `mine_collocations`."""
    sizes = range(2, len(counts))
    non_nested = [
        _drop_nested_phrases(_scored(counts, size), counts[size], size, nested_percent)
        for size in sizes
    ]
    scored = reduce(DataFrame.unionByName, non_nested, _scored(counts, len(counts)))
    totals = counts[0].frame.filter("phrase = ''").selectExpr("lang", "count AS n")
    ranked = join_dimension(
        _best(scored, sum(table.rows for table in counts[1:]), top),
        totals,
        "lang",
        reread=False,
    )
    return ranked.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def mine_collocations(
    documents: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    top: int = 2000,
    nested_percent: int = 50,
) -> DataFrame:
    """Return the `top` collocations in `text` for each `lang` as (lang, rank, phrase, a, l, r, n, score).

    Texts are split into segments on `.,;:!?` and line breaks, then into words on spaces and tabs, with A-Z
    lowercased. A candidate is 2 to `max_words` words from one segment whose count `a` is at least `min_count`. Each
    split into a left and right part, with counts `l` and `r`, scores `MAX_SCORE * a * a / (l * r)`, rounded down in
    exact arithmetic. The lowest-scoring split is used, or the first one on a tie. A candidate is dropped if a longer
    candidate containing it has at least `nested_percent` percent of its count. `n` is the language's total word
    count. Score ties are broken by descending frequency, then by the phrase's byte order.

    Null texts have no words, and null languages become "und". Duplicate rows are each counted, texts may be any
    length, other columns are ignored, and empty input returns no rows.
    """
    require_at_least(2, max_words=max_words)
    require_at_least(1, min_count=min_count, top=top)
    counts = ChunkDictionary.of(documents, overlap=max_words - 1).frequent_phrases(
        min_count
    )
    return rank_phrases(counts, top, nested_percent)
