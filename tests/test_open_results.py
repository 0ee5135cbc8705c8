"""Tests for ML and approximate jobs, which have no exact expected output.

Invariants are checked on the sample and edge-case tables; quality only where there is enough training data.
"""

import json
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from shelfrank.jobs import JOBS
from tests.helpers import ExpectedResults, get_expected_results, write_tables
from tests.shop import generate_edge_case_tables


@dataclass
class ShopDataset:
    spark: object
    folder: str
    expected: ExpectedResults
    is_sample: bool

    def run(self, name: str, **settings) -> pd.DataFrame:
        return JOBS[name](self.spark, self.folder, **settings).toArrow().to_pandas()

    def __getitem__(self, name: str) -> pd.DataFrame:
        return self.expected[name].to_pandas()


@pytest.fixture(scope="module", params=["sample", "odd"])
def shop(request, spark, sample_tables, tmp_path_factory):
    is_sample = request.param == "sample"
    input_dir = (
        sample_tables
        if is_sample
        else write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())
    )
    return ShopDataset(spark, input_dir, get_expected_results(input_dir), is_sample)


def unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack(vectors.to_list()).astype(float)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def assert_ranked(
    df: pd.DataFrame, group_col: str, id_col: str, scores: pd.Series
) -> None:
    sorted_df = df.assign(cost=-scores).sort_values([group_col, "cost", id_col])
    assert (sorted_df["rank"] == sorted_df.groupby(group_col).cumcount() + 1).all()
    assert not df.duplicated([group_col, id_col]).any()


def assert_hits_marked(df: pd.DataFrame, shop: ShopDataset) -> None:
    held_out = set(shop["held_out_pairs"].itertuples(index=False, name=None))
    assert df.hit.to_list() == [
        pair in held_out for pair in zip(df.uid, df.gid, strict=True)
    ]


def adjacent_word_similarity_gap(model: pd.DataFrame, sentences) -> float:
    """Validate the model and return the mean cosine similarity of adjacent words minus that of all word pairs."""
    assert dict(zip(model.iloc[:, 0], model.occurrences, strict=True)) == Counter(
        w for s in sentences for w in s
    )
    vectors = unit(model.vector)
    assert vectors.shape[1] == 100 and np.allclose(np.linalg.norm(vectors, axis=1), 1)
    word_index = {word: i for i, word in enumerate(model.iloc[:, 0])}
    left, right = np.array(
        [
            (word_index[a], word_index[b])
            for words in sentences
            for a, b in pairwise(words)
            if a != b
        ]
    ).T
    mean_similarity = ((vectors.sum(axis=0) ** 2).sum() - len(word_index)) / (
        len(word_index) * (len(word_index) - 1)
    )
    return (vectors[left] * vectors[right]).sum(axis=1).mean() - mean_similarity


def test_statistical_segmentation_uses_known_words_in_title_order(shop):
    df = shop.run("title_words_statistical").merge(
        shop["title_runs"].query("not in_channel"), how="outer"
    )
    word_lists = shop["word_lists"]
    vocabulary = set(word_lists.word[~word_lists.is_stop])
    stop_words = set(word_lists.word[word_lists.is_stop])
    assert len(df) == len(shop["title_words"])
    for words, runs in zip(df.words, df.runs, strict=True):
        characters = iter("".join(runs))
        assert all(character in characters for character in "".join(words))
        assert all(
            word not in stop_words
            and (word in vocabulary or len(word) == 1 or word in runs)
            for word in words
        )


def test_export_writes_one_line_per_click(shop):
    lines = (
        (shop["click_ingest"].uid + " " + shop["click_ingest"].gid)
        .str.encode("gbk", "replace")
        .str.decode("gbk")
    )
    assert dict(shop.run("click_export_text").itertuples(index=False)) == Counter(
        "\n".join(lines).split("\n")
    )


def test_related_items_are_top_k_neighbours(shop):
    pairs = shop["stream_item_cosine"]
    symmetric_pairs = pd.concat(
        [pairs, pairs.rename(columns={"gid_a": "gid_b", "gid_b": "gid_a"})]
    )
    top_pairs = (
        symmetric_pairs.assign(cost=-symmetric_pairs.cosine.round(9))
        .sort_values(["gid_a", "cost", "gid_b"])
        .groupby("gid_a")
        .head(30)
    )
    exported = shop.run("related_goods_export").sort_values("gid")
    entries = [
        (gid, entry)
        for gid, payload in exported.itertuples(index=False)
        for entry in json.loads(payload)
    ]
    assert [(gid, entry["gid"]) for gid, entry in entries] == list(
        zip(top_pairs.gid_a, top_pairs.gid_b, strict=True)
    )
    scaled_scores = (
        top_pairs.cosine.to_numpy()
        / top_pairs.groupby("gid_a").cosine.transform("max").to_numpy()
    )
    assert np.allclose([entry["score"] for _, entry in entries], scaled_scores)


def test_approx_distinct_user_counts_are_within_tolerance(shop):
    exact_df = shop["click_ingest"].groupby("gid").uid.agg(["size", "nunique"])
    df = shop.run("item_audience_approx").set_index("gid").join(exact_df, how="outer")
    error = (df.users - df["nunique"]).abs()
    assert (df.clicks == df["size"]).all() and df.users.between(1, df.clicks).all()
    assert (error <= np.maximum(1, 0.05 * df["nunique"])).all()


def test_approx_quantiles_are_within_rank_tolerance(shop):
    df = shop.run("user_activity_quantiles_approx")
    assert len(df) == 10
    for side, per_mille, population, clicks in df.itertuples(index=False):
        counts = np.sort(
            shop["click_ingest"]["uid" if side == "user" else "gid"].value_counts()
        )
        in_tolerance = (
            np.abs(np.arange(1, len(counts) + 1) - len(counts) * per_mille / 1000)
            <= 1 + len(counts) / 10000
        )
        assert population == len(counts) and clicks in counts[in_tolerance]


@pytest.mark.parametrize("sample_users", [500, 20])
def test_sampled_cosines_are_within_tolerance(shop, sample_users):
    exact_df = shop["stream_item_cosine"]
    df = shop.run("item_cosine_approx", sample_users=sample_users)
    df = df.merge(
        exact_df,
        on=["gid_a", "gid_b"],
        how="outer",
        suffixes=("", "_true"),
        validate="1:1",
    )
    estimated_df = df.dropna(subset="cosine")
    assert df.cosine[df.cosine_true >= 0.2].notna().mean() >= 0.95
    assert (
        (estimated_df.cosine - estimated_df.cosine_true).abs()
        <= np.maximum(0.05, 0.2 * estimated_df.cosine_true)
    ).mean() >= 0.95


def test_approx_similar_items_have_exact_scores_and_high_recall(shop):
    titles = (
        shop["title_vectors"].loc[lambda x: x.vector.map(np.any)].sort_values("gid")
    )
    item_ids, offsets = np.unique(titles.gid, return_index=True)
    cosines = unit(titles.vector) @ unit(titles.vector).T
    cosines = np.maximum.reduceat(
        np.maximum.reduceat(cosines, offsets, axis=1).T, offsets, axis=1
    )
    np.fill_diagonal(cosines, -np.inf)
    df = shop.run("similar_goods_approx")
    item_idx = item_ids.searchsorted(df.gid)
    neighbour_idx = item_ids.searchsorted(df.other)
    assert (np.bincount(item_idx, minlength=len(item_ids)) == 10).all()
    assert np.allclose(df.score, cosines[item_idx, neighbour_idx], rtol=0, atol=1e-9)
    assert_ranked(df, "gid", "other", df.score.round(9))
    recall = (
        df.score >= np.partition(cosines, -10, axis=1)[item_idx, -10] - 1e-6
    ).mean()
    assert recall >= 0.9


def test_title_clusters_are_compact_and_converged(shop):
    titles = shop["title_vectors"].loc[lambda x: x.vector.map(np.any)]
    df = shop.run("title_clusters").merge(
        titles, on=["gid", "title"], how="outer", validate="1:1"
    )
    points = unit(df.vector)
    centroids = pd.DataFrame(points).groupby(df.theme.to_numpy()).mean()
    distances = (
        1
        - 2 * points @ centroids.to_numpy().T
        + (centroids.to_numpy() ** 2).sum(axis=1)
    )
    assert df.theme.between(0, 49).all()
    assert np.allclose(
        df.distance,
        distances[np.arange(len(df)), centroids.index.get_indexer(df.theme)],
    )
    converged_ratio = (df.distance <= distances.min(axis=1) + 1e-9).mean()
    unexplained_variance_ratio = (
        df.distance.sum() / ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert converged_ratio >= 0.95 and unexplained_variance_ratio <= 0.5
