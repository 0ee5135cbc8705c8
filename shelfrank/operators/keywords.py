"""Title matching by TF-IDF similarity, which needs no word embedding model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scalars import double_literal
from shelfrank.functions.sparse import Rule
from shelfrank.operators.blending import Terms, blend, stage_lists
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.ranking import tree_merge_lists
from shelfrank.operators.staging import Staged, stage
from shelfrank.params import COSINE_DECIMALS
from shelfrank.session import run_concurrently

# Channel titles per page of a word's posting list.
_PAGE_SIZE = 1000
# A title id consists of the item id, a separator that sorts before all other characters, and a number with this
# many digits. Title ids therefore sort in the same order as item ids.
_NUMBER_DIGITS = 16


def _extract_gid_sql(title_id: str) -> str:
    return f"left({title_id}, length({title_id}) - {_NUMBER_DIGITS + 1})"


def _top_title_counts(titles: DataFrame, num_items: int) -> list[int]:
    """Return the title counts of the `num_items` items with the most titles."""
    return [
        row["count"]
        for row in titles.groupBy("gid")
        .count()
        .orderBy(F.desc("count"))
        .take(num_items)
    ]


def _compute_term_weights(titles: Staged) -> DataFrame:
    """Return TF-IDF (in_channel, title, word, weight), L2-normalised per title, with the word's `postings` and `pages`."""
    occurrences = titles.frame.selectExpr(
        "in_channel", "title", "explode(words) AS word"
    )
    distinct_title_words = titles.frame.selectExpr(
        "in_channel", "explode(array_distinct(words)) AS word"
    )
    word_stats = distinct_title_words.groupBy("word").agg(
        F.expr(
            f"ln({double_literal(titles.measures['goods_titles'] + 1)} / (count_if(NOT in_channel) + 1)) AS rarity"
        ),
        F.expr("count_if(in_channel) AS postings"),
    )
    return (
        join_dimension(
            occurrences,
            word_stats.filter("rarity > 0"),
            "word",
            most_bytes=2 * titles.bytes,
        )
        .repartition("title")
        .groupBy("in_channel", "title", "word", "postings")
        .agg(F.expr("count(*) * max(rarity) AS weight"))
        .withColumn(
            "weight",
            F.expr("weight / sqrt(sum(weight * weight) OVER (PARTITION BY title))"),
        )
        .selectExpr("*", f"int(ceil(postings / {_PAGE_SIZE})) AS pages")
    )


def keyword_matches(segmented_titles: DataFrame, k: int) -> DataFrame:
    """Return, for each item, a ranked list of up to `k` channel items that share a weighted word with it.

    `segmented_titles` has (in_channel, gid, words) for each distinct title in both catalogues. IDF is
    computed over the titles outside the channel. Only titles that share a word are compared.
    """
    title_id_sql = f"concat(gid, chr(0), lpad(hex(monotonically_increasing_id()), {_NUMBER_DIGITS}, '0'))"
    titles = stage(
        segmented_titles.selectExpr(
            "in_channel", "gid", f"{title_id_sql} AS title", "words"
        ),
        goods_titles="count_if(NOT in_channel)",
        most_words="max(size(words))",
    )
    weights = stage(
        _compute_term_weights(titles).filter("pages > 0"),
        terms="sum(pages)",
        most_pages="max(pages)",
    )
    query_terms = (
        weights.frame.filter("NOT in_channel")
        .selectExpr("*", "explode(sequence(0, pages - 1)) AS page")
        .selectExpr("title AS owner", "concat(page, ':', word) AS via", "weight")
    )
    postings = (
        weights.frame.filter("in_channel")
        .groupBy(F.expr("concat(pmod(hash(title), pages), ':', word) AS owner"))
        .agg(F.expr("collect_list(struct(title, weight)) AS entries"))
        .selectExpr("owner", "entries.title AS ids", "entries.weight AS scores")
    )

    # Keeping as many titles as any k items can have in total guarantees the best title of each top-k item is included.
    title_limit, max_titles_per_item, posting_lists = run_concurrently(
        segmented_titles.sparkSession,
        lambda: sum(_top_title_counts(titles.frame.filter("in_channel"), k)),
        lambda: sum(_top_title_counts(titles.frame.filter("NOT in_channel"), 1)),
        lambda: stage_lists(postings),
    )
    max_terms = titles.measures["most_words"] * weights.measures["most_pages"]
    rule = Rule(limit=max(k, title_limit), decimals=COSINE_DECIMALS, ranked=False)
    title_matches = blend(
        Terms(query_terms, weights.measures["terms"], max_terms), posting_lists, rule
    ).selectExpr(
        f"{_extract_gid_sql('owner')} AS owner",
        f"transform(ids, id -> {_extract_gid_sql('id')}) AS ids",
        "scores",
        f"pmod(hash(owner), {max_titles_per_item + 1}) AS part",
    )
    return tree_merge_lists(title_matches, max_titles_per_item + 1, k)
