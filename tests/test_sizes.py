"""Results must not depend on size limits or core count, and an outlier user or item must not slow down the rest."""

import random
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa

from shelfrank import Params
from shelfrank.functions.products import product_sums_by_row
from shelfrank.operators import content, similarity
from shelfrank.operators.baskets import build_baskets
from shelfrank.operators.interactions import count_interactions
from shelfrank.operators.nearest import build_index
from shelfrank.operators.ranking import explode_user_lists
from shelfrank.operators.staging import stage
from tests.helpers import make_df, override_limits, collect_sorted


def test_cosine_ties_after_weighting_are_broken_by_id(spark, either_plan):
    def make_unit_vector(cosine: float) -> list[float]:
        return [cosine, (1 - cosine**2) ** 0.5]

    vector_schema = "id string, vector array<double>"
    candidates = [
        ("a", make_unit_vector(0.5)),
        *((f"b{n}", make_unit_vector(0.500000002)) for n in range(9)),
        ("far", make_unit_vector(0.2)),
    ]
    item_vectors = stage(
        make_df(
            spark,
            [("weak", make_unit_vector(1)), ("strong", [0.0, 0.0])],
            vector_schema,
        ).toDF("owner", "vector")
    )
    seed_items = stage(
        make_df(
            spark,
            [("u", "weak", 0.1), ("u", "strong", 1.0)],
            "uid string, gid string, score double",
        )
    )
    matches = content.weighted_matches(
        seed_items,
        item_vectors,
        build_index(make_df(spark, candidates, vector_schema)),
        Params(list_size=1),
    )
    assert collect_sorted(explode_user_lists(matches)) == [("u", 1, "a", 0.05)]


def test_summing_distinct_products_uses_bounded_memory():
    left = np.arange(-2000, 500) / 4
    right = np.arange(-1500, 500) / 8
    tracemalloc.start()
    (total,) = product_sums_by_row(pa.array([left]), pa.array([right]))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == np.unique(np.outer(left, right)).sum() and peak_bytes < 20 << 20


def test_similarity_handles_user_with_many_negative_and_zero_scores(spark):
    negative_scores = -np.arange(1.0, 1201)
    rows = [("u", gid, score) for gid, score in product("ab", negative_scores)] + [
        ("u", f"g{n}", 0.0) for n in range(5000)
    ]
    interaction_counts = count_interactions(
        make_df(
            spark, [*rows, ("u", "liked", 1.0)], "uid string, gid string, score double"
        )
    )
    (pair,) = similarity.find_similar_pairs(
        build_baskets(interaction_counts, Params()), 0.1
    ).collect()
    assert pair[:4] == (
        "a",
        "b",
        1,
        np.unique(np.outer(negative_scores, negative_scores)).sum(),
    )
