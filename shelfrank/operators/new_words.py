"""Discovery of out-of-vocabulary words from the characters that segmentation leaves unmatched.

An n-gram of unmatched characters is likely a word if it occurs in varied contexts and its parts rarely occur separately.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import words
from shelfrank.functions.scalars import meets_threshold
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.staging import Staged, stage
from shelfrank.operators.titles import Segmenter
from shelfrank.params import COSINE_DECIMALS, require_at_least


def _count_candidate_ngrams(
    titles: DataFrame, gap_segmenter: Segmenter, max_length: int
) -> Staged:
    """Stage (word, occurrences, goods, variety) for every n-gram of up to `max_length` unmatched characters."""
    han_runs = titles.selectExpr(
        "gid", f"explode({words.runs('title')}) AS title"
    ).filter(words.is_han("title"))
    ngram_spans = (
        gap_segmenter.cut(han_runs)
        .selectExpr("gid", "explode_outer(words) AS stretch")
        .selectExpr("*", "explode(sequence(2, length(stretch) - 1)) AS start")
        .selectExpr(
            "*",
            f"explode(sequence(1, least({max_length}, length(stretch) - start))) AS size",
        )
    )
    context_counts = (
        f"count(DISTINCT substr(stretch, {position}, 1))"
        for position in ("start - 1", "start + size")
    )
    aggregates = [
        "count(*) AS occurrences",
        "count(DISTINCT gid) AS goods",
        f"int(least({', '.join(context_counts)})) AS variety",
    ]
    return stage(
        ngram_spans.groupBy(F.expr("substr(stretch, start, size) AS word")).agg(
            *map(F.expr, aggregates)
        )
    )


def find_new_words(
    titles: DataFrame,
    gap_segmenter: Segmenter,
    min_length: int,
    max_length: int,
    min_variety: int,
    min_cohesion: float,
) -> DataFrame:
    """Return (word, occurrences, goods, variety, cohesion) for the likely new words in distinct (gid, title) rows.

    `variety` (accessor variety) is the number of distinct characters before or after the word, whichever is smaller.
    `cohesion` is the word's frequency divided by the geometric mean of its two parts' frequencies, taking the
    minimum over all split points.
    """
    require_at_least(2, shortest=min_length)
    require_at_least(min_length, longest=max_length)
    ngrams = _count_candidate_ngrams(titles, gap_segmenter, max_length)
    candidates = ngrams.frame.filter(
        f"length(word) >= {min_length} AND variety >= {min_variety}"
    )
    splits = candidates.selectExpr(
        "*", "explode(sequence(1, length(word) - 1)) AS cut"
    ).selectExpr(
        *candidates.columns, "left(word, cut) AS head", "substr(word, cut + 1) AS tail"
    )
    for part in ("head", "tail"):
        part_counts = ngrams.frame.selectExpr(
            f"word AS {part}", f"occurrences AS {part}_uses"
        )
        splits = join_dimension(splits, part_counts, part, most_bytes=ngrams.bytes)
    cohesion = F.expr(
        "min(occurrences / sqrt(double(head_uses) * tail_uses)) AS cohesion"
    )
    return (
        splits.groupBy(*candidates.columns)
        .agg(cohesion)
        .filter(meets_threshold("cohesion", min_cohesion, COSINE_DECIMALS))
    )
