"""Tests for title segmentation, embedding and similarity search. All data is synthetic."""

import re

import numpy as np
import pytest

from shelfrank import Inputs, TableSource
from shelfrank.operators import titles
from shelfrank.operators.blending import stage_lists
from shelfrank.operators.content import top_matches_per_user, build_seeds
from shelfrank.operators.nearest import build_index
from shelfrank.operators.ranking import explode_user_lists
from shelfrank.operators.staging import stage
from shelfrank.operators.title_vectors import WordVectors
from shelfrank.plans import catalogue
from tests.helpers import make_df, get_physical_plan, collect_sorted, write_tables

VECTOR_SCHEMA = "id string, vector array<double>"


def make_words_df(spark, *words):
    return make_df(spark, [(word,) for word in words], "word string")


def make_titles_df(spark, *texts):
    return make_df(
        spark,
        [(f"{i:03d}", text) for i, text in enumerate(texts)],
        "gid string, title string",
    )


def test_titles_are_repartitioned_across_all_cores_even_for_small_input(spark):
    repartitioned_df = titles.deduplicate_and_repartition_titles(
        make_titles_df(spark, *["茶"] * 200)
    )
    assert (
        len(set(repartitioned_df.selectExpr("spark_partition_id()").collect()))
        == spark.sparkContext.defaultParallelism
    )


def test_dictionary_segmentation(spark, either_plan):
    dictionary_df = make_words_df(
        spark, "茶杯", "茶杯垫", "杯垫", " 红茶 ", "", "红茶", "usb线"
    )
    segmenter = titles.dictionary_segmenter(
        dictionary_df, make_words_df(spark, "的", " THE ", "")
    )
    cases = {
        "红茶的茶杯垫": ["红茶", "茶杯垫"],
        "红茶杯垫": ["红茶", "杯垫"],
        "茶 杯": ["茶", "杯"],
        "The CAFÉ\t500ML/USB线😀ＸＬ x²_y": [
            "cafÉ",
            "500ml",
            "usb",
            "线",
            "ＸＬ",
            "x",
            "y",
        ],
        "的 the": [],
        "": [],
        "茶杯" * 3000: ["茶杯"] * 3000,
    }
    assert {
        row.title: row.words
        for row in segmenter.cut(make_titles_df(spark, *cases)).collect()
    } == cases


def test_bigram_tokenization(spark, either_plan):
    cases = {
        "红茶杯垫": ["红茶", "杯垫"],
        "茶A4纸的": ["茶", "a4", "纸的"],
        "的 THE": [],
        "": [],
    }
    tokenized_df = titles.with_bigrams(
        make_titles_df(spark, *cases), make_words_df(spark, "茶杯", "的", "The ")
    )
    assert {row.title: row.tokens for row in tokenized_df.collect()} == cases


def test_statistical_segmenter_resolves_ambiguity_where_longest_match_fails(
    spark, either_plan
):
    titles_df = make_titles_df(
        spark, "研究生命起源", *["生命起源", "研究 起源", "生命的研究"] * 5
    )
    word_lists = make_words_df(spark, "研究", "研究生", "生命", "起源"), make_words_df(
        spark, "的"
    )
    assert collect_sorted(titles.dictionary_segmenter(*word_lists).cut(titles_df))[0][
        2
    ] == ["研究生", "命", "起源"]
    segmented = collect_sorted(
        titles.statistical_segmenter(titles_df, *word_lists, passes=2).cut(titles_df)
    )
    assert [segmented[0][2], segmented[3][2]] == [
        ["研究", "生命", "起源"],
        ["生命", "研究"],
    ]


def test_out_of_vocabulary_words_count_as_zero_vectors_in_mean(spark, either_plan):
    embeddings_df = make_df(
        spark,
        [("red", [2.0, 4.0]), ("void", [0.0, 0.0])],
        "word string, vector array<float>",
    )
    sentences = [(["red", "zzz"],), (["red", "void", "red", "red"],), (["zzz"],), ([],)]
    assert collect_sorted(
        WordVectors(embeddings_df).embed(
            make_df(spark, sentences, "words array<string>")
        )
    ) == [
        (0, 0, [0, 0]),
        (1, 0, [0, 0]),
        (2, 1, [1, 2]),
        (4, 4, [1.5, 3]),
    ]


def test_cosine_with_a_zero_vector_is_zero(spark, either_plan):
    vectors_df = make_df(
        spark,
        [("a", [2.0, 0.0]), ("b", [0.0, 1.0]), ("c", [-1.0, 0.0]), ("d", [0.0, 0.0])],
        VECTOR_SCHEMA,
    )
    scored_df = build_index(vectors_df).score_listed(
        vectors_df.selectExpr("id AS owner", "vector", "array('a') AS ids")
    )
    cosines_df = scored_df.selectExpr("owner", "scores[0]")
    assert collect_sorted(cosines_df) == [("a", 1), ("b", 0), ("c", -1), ("d", 0)]


def test_channel_item_gets_max_score_across_titles_and_seeds(spark, either_plan):
    channel_rows = [
        ("x", [1.0, 0.0]),
        ("x", [-1.0, 0.0]),
        ("y", [3.0, 4.0]),
        ("blank", [0.0, 0.0]),
    ]
    item_rows = [
        ("g1", [-1.0, 0.0]),
        ("g1", [0.0, -1.0]),
        ("g2", [0.0, 1.0]),
        ("empty", [0.0, 0.0]),
    ]
    index = build_index(make_df(spark, channel_rows, VECTOR_SCHEMA))
    matches = stage_lists(
        index.nearest(
            make_df(spark, item_rows, "owner string, vector array<double>"), 2
        )
    )
    seed_rows = [
        ("both", "g1"),
        ("both", "g2"),
        ("tied", "empty"),
        ("lost", "unlisted"),
    ]
    user_lists_df = top_matches_per_user(
        build_seeds(stage(make_df(spark, seed_rows, "uid string, gid string")), 2),
        matches,
        2,
    )
    expected = [
        ("both", 1, "x", 1),
        ("both", 2, "y", 0.8),
        ("tied", 1, "blank", 0),
        ("tied", 2, "x", 0),
    ]
    assert collect_sorted(explode_user_lists(user_lists_df)) == expected


def reference_top_cosines(ids: list[str], vectors: np.ndarray) -> dict[tuple, float]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    max_cosines = {}
    for (i, j), cosine in np.ndenumerate((unit_vectors @ unit_vectors.T).round(6)):
        max_cosines[ids[i], ids[j]] = max(cosine, max_cosines.get((ids[i], ids[j]), -1))
    return max_cosines


@pytest.fixture
def cloud(spark):
    """Return random vectors, a third of which share one ID, and the maximum cosine similarity for each ID pair."""
    vectors = np.random.default_rng(1).normal(size=(60, 4))
    ids = ["00"] * 20 + [f"{i}" for i in range(20, 60)]
    return make_df(
        spark, list(zip(ids, vectors.tolist(), strict=True)), VECTOR_SCHEMA
    ), reference_top_cosines(ids, vectors)


def test_exact_search_matches_brute_force(cloud, either_plan):
    vectors_df, expected = cloud
    index = build_index(vectors_df)
    actual = collect_sorted(
        explode_user_lists(
            index.nearest(
                vectors_df.selectExpr("id AS owner", "vector", "array(id) AS barred"), 3
            )
        )
    )
    for owner in {a for a, _ in expected}:
        expected_top_k = sorted(
            (-cosine, b) for (a, b), cosine in expected.items() if a == owner != b
        )[:3]
        assert [
            (-score, gid) for uid, _, gid, score in actual if uid == owner
        ] == expected_top_k

    queries_df = vectors_df.filter("id != '00'").selectExpr(
        "id AS owner", "vector", "array('00', '33') AS ids"
    )
    scored = collect_sorted(explode_user_lists(index.score_listed(queries_df)))
    assert len(scored) == 80 and all(
        score == expected[owner, gid] for owner, _, gid, score in scored
    )


def test_discovered_word_is_segmented_as_one_token(spark, tmp_path):
    item_rows = [
        ("a", "红茶甲乙绿茶"),
        ("a", "甲乙杯子"),
        ("b", "杯子甲乙2"),
        ("b", "杯子甲乙2"),
        ("c", "甲的乙丙"),
    ]
    word_lists = {
        "word_dictionary": [("红茶",), ("绿茶",), ("杯子",), ("乙丙",)],
        "stop_words": [("的",)],
    }
    input_dir = write_tables(tmp_path / "in", goods_info=item_rows, **word_lists)
    assert collect_sorted(
        catalogue.dictionary_new_words(spark, input_dir, output=tmp_path)
    ) == [("甲乙", 3, 2, 3, 0.866025)]
    extended_inputs = Inputs(
        input_dir,
        {"word_dictionary": TableSource(f"{tmp_path}/word_dictionary", "published")},
    )
    assert catalogue.title_words(spark, extended_inputs).filter(
        "gid = 'b'"
    ).first().words == ["杯子", "甲乙", "2"]


def test_large_title_input_gets_more_partitions_than_cores(spark):
    titles_df = spark.range(10**7).selectExpr(
        "string(id) AS goods_id", "'tea' AS title"
    )
    (num_partitions,) = re.findall(
        r"(\d+)\), REPARTITION", get_physical_plan(titles.distinct_titles(titles_df))
    )
    assert int(num_partitions) > 10 * spark.sparkContext.defaultParallelism
