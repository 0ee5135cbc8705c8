"""Benchmark contamination detection with a prefix-filtered containment join, using only built-in functions.

Each window of a benchmark item is a set of shingles. A document containing the window contains all of them,
so with shingles ordered by ascending corpus frequency, the prefix filter needs only the rarest one. Only that
shingle is joined. Its offset in the window gives a candidate start position; candidates outside the
document's bounds are discarded, and the rest are verified by exact word match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.frames import columns_except, document_key, with_struct_fields
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.staging import Staged, stage
from shelfrank.params import require_at_least
from shelfrank.session import Limit

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Matches runs of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
_SHINGLE_WORDS = 3
_RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "contaminated")

# Number of words covered by the union of `spans`.
_COVERED_WORDS_SQL = """
    aggregate(
        array_sort(spans),
        named_struct('words', 0L, 'reach', 0),
        (seen, span) -> named_struct(
            'words', seen.words + greatest(span.stop - greatest(span.start, seen.reach), 0),
            'reach', greatest(seen.reach, span.stop)),
        seen -> seen.words)
"""


def _tokenize(df: DataFrame) -> DataFrame:
    """Replace the `text` column with a `words` array, lowercasing only A-Z."""
    text = F.col("text")
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    is_ascii = F.length(text) == F.octet_length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )
    return with_struct_fields(
        df,
        F.struct(
            F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words")
        ),
    ).drop("text")


def _shingle_hash(position: str, width: str) -> str:
    """Build a SQL expression that hashes `width` elements of `words` starting at `position`."""
    word_exprs = (
        f"IF({shift} < {width}, get(words, {position} + {shift}), NULL)"
        for shift in range(_SHINGLE_WORDS)
    )
    return f"xxhash64({', '.join(word_exprs)}) AS shingle"


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct sliding windows of each benchmark item as (item_id, words)."""
    items = _tokenize(benchmark.select("item_id", "text")).filter("size(words) > 0")
    starts = items.selectExpr(
        "*",
        f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1))) AS start",
    )
    return starts.selectExpr(
        "item_id", f"slice(words, start, {window_words}) AS words"
    ).distinct()


def _document_shingles(texts: DataFrame, narrowest: int, widest: int) -> DataFrame:
    """Return (key, words, position, shingle) for each word position and each width from `narrowest` to `widest`."""
    positions = _tokenize(texts).selectExpr(
        "key", "words", "posexplode(words) AS (position, word)"
    )
    width_expr = (
        f"explode(sequence({narrowest}, {widest}))" if narrowest < widest else widest
    )
    shingles = positions.selectExpr("*", f"{width_expr} AS width")
    return shingles.selectExpr(
        "key", "words", "position", _shingle_hash("position", "width")
    )


def _prefixes(windows: Staged, shingles: DataFrame) -> Staged:
    """Return distinct (shingle, offset, length) rows: each window's rarest shingle, its offset and the window length.

    A shingle has at most one row per offset and length, regardless of how many windows share it.
    """
    with_width = windows.frame.selectExpr(
        "words", f"least(size(words), {_SHINGLE_WORDS}) AS width"
    )
    with_offsets = with_width.selectExpr(
        "*", "explode(sequence(0, size(words) - width)) AS offset"
    )
    window_shingles = with_offsets.selectExpr(
        "words", "offset", _shingle_hash("offset", "width")
    )
    distinct_shingles = stage(window_shingles.select("shingle").distinct())
    corpus_counts = (
        join_dimension(
            shingles.select("shingle"), distinct_shingles, "shingle", "left_semi"
        )
        .groupBy("shingle")
        .count()
    )
    with_counts = join_dimension(window_shingles, corpus_counts, "shingle", "left")
    rarest = with_counts.groupBy("words").agg(
        F.expr("min(struct(coalesce(count, 0) AS uses, shingle, offset)) AS first")
    )
    return stage(
        rarest.selectExpr(
            "first.shingle", "first.offset", "size(words) AS length"
        ).distinct()
    )


def _find_candidate_spans(
    texts: DataFrame, shingles: DataFrame, prefixes: Staged
) -> DataFrame:
    """Return (key, start, stop, words) for each document span with a prefix shingle at the expected offset."""

    def to_valid_spans(matches: DataFrame) -> DataFrame:
        bounds = matches.selectExpr(
            "*", "position - offset AS start", "position - offset + length AS stop"
        )
        return bounds.filter("start >= 0 AND stop <= n_words")

    shingles = shingles.withColumn("n_words", F.size("words"))
    if prefixes.bytes <= Limit.BROADCAST_BYTES.of(texts.sparkSession):
        candidates = to_valid_spans(join_dimension(shingles, prefixes, "shingle"))
    else:
        # Drop `words` before the shuffle, then re-tokenize only the candidate documents.
        valid_spans = to_valid_spans(
            join_dimension(shingles.drop("words"), prefixes, "shingle")
        )
        spans_by_doc = valid_spans.groupBy("key").agg(
            F.expr("collect_set(struct(start, stop)) AS spans")
        )
        candidates = _tokenize(join_dimension(texts, spans_by_doc, "key")).selectExpr(
            "key", "words", "inline(spans)"
        )
    # The optimizer may evaluate the slice before the bounds filter, so it must be valid for any start.
    return candidates.selectExpr(
        "key",
        "start",
        "stop",
        "slice(words, greatest(start, 0) + 1, stop - start) AS words",
    )


def _find_benchmark_hits(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> Staged:
    """Return (key, n_hit, item_ids) for documents that contain a benchmark window."""
    require_at_least(1, window_words=window_words)
    width = f"least(size(words), {_SHINGLE_WORDS})"
    windows = stage(
        _benchmark_windows(benchmark, window_words),
        narrowest=f"min({width})",
        widest=f"max({width})",
    )
    texts = documents.select(document_key().alias("key"), "text")
    shingles = _document_shingles(texts, **windows.measures)
    candidates = _find_candidate_spans(texts, shingles, _prefixes(windows, shingles))
    passages = windows.frame.select("words").distinct()
    occurrences = join_dimension(
        candidates, passages, "words", "left_semi", windows.bytes, reread=False
    )
    agg_exprs = (
        "collect_set(struct(start, stop)) AS spans",
        "collect_set(words) AS passages",
    )
    doc_hits = (
        occurrences.groupBy("key")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr("key", f"{_COVERED_WORDS_SQL} AS n_hit", "passages")
    )
    # Join each window to its benchmark items once per document, even if it occurs there repeatedly.
    item_hits = join_dimension(
        doc_hits.selectExpr("key", "n_hit", "explode(passages) AS words"),
        windows,
        "words",
        reread=False,
    )
    return stage(
        item_hits.groupBy("key", "n_hit").agg(
            F.expr("array_sort(collect_set(item_id)) AS item_ids")
        )
    )


def _word_count(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(text_col, F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def _is_contaminated(n_words: Column, min_hit_percent: float) -> Column:
    return F.col("n_hit").isNotNull() & (
        100 * F.col("n_hit") >= min_hit_percent * n_words
    )


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: float = 5,
) -> DataFrame:
    """Add `n_words`, `n_hit`, the sorted matching `item_ids`, and `contaminated` to (doc_id, text) rows.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. A window is
    `window_words` consecutive words of a `benchmark` row (item_id, text), or the whole text if it is shorter. `n_hit`
    counts the words covered by any matching window. A document is contaminated if it has a match and at least
    `min_hit_percent` percent of its words are covered. Null texts have no words. Duplicate items count once; items
    with a null ID contribute to `n_hit` but are omitted from `item_ids`.
    """
    hits = _find_benchmark_hits(documents, benchmark, window_words)
    keyed_docs = documents.select(
        document_key().alias("key"),
        F.struct(*columns_except(documents, _RESULT_COLUMNS)).alias("row"),
    )
    with_counts = with_struct_fields(
        keyed_docs, F.struct(_word_count("row.text").alias("n_words"))
    )
    return join_dimension(with_counts, hits, "key", "left").select(
        "row.*",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        _is_contaminated(F.col("n_words"), min_hit_percent).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: float = 5,
) -> DataFrame:
    """Drop the documents that `measure_contamination` would flag and return the rest unchanged."""
    keyed_docs = documents.select(
        document_key().alias("key"), F.struct("*").alias("row")
    )
    with_hits = join_dimension(
        keyed_docs,
        _find_benchmark_hits(documents, benchmark, window_words),
        "key",
        "left",
    )
    return with_hits.filter(
        ~_is_contaminated(_word_count("row.text"), min_hit_percent)
    ).select("row.*")
