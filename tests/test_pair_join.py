"""Tests for the item similarity threshold join: exact results and low shuffle volume."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank import Params
from shelfrank.functions import pairs
from shelfrank.operators import score_products, similarity
from shelfrank.operators.baskets import build_baskets
from shelfrank.operators.co_occurrence import BasketSizes, PairJoin
from shelfrank.operators.interactions import count_interactions
from shelfrank.session import Limit
from tests.helpers import make_df, override_limits, collect_sorted

SCORE_SETS = st.sets(
    st.sampled_from([-3.0, -1.0, 0.5, 1.0, 2.0, 4.0]), min_size=1, max_size=3
)
BASKETS = st.lists(
    st.dictionaries(st.integers(0, 5), SCORE_SETS, min_size=2), min_size=1, max_size=8
)


def make_baskets_df(spark, rows: list[tuple]):
    return build_baskets(
        count_interactions(
            make_df(spark, rows, "uid bigint, gid bigint, score double")
        ),
        Params(),
    )


def reference_dot_products(baskets: list[dict]) -> Counter:
    dot_products = Counter()
    for basket in baskets:
        for a, b in combinations(sorted(basket), 2):
            dot_products[a, b] += sum({x * y for x in basket[a] for y in basket[b]})
    return dot_products


def build_profiles(baskets: list[dict]) -> dict:
    magnitudes = np.array(
        [
            [sum(map(abs, basket.get(item, ()))) for basket in baskets]
            for item in range(6)
        ],
        dtype=float,
    )
    norms = np.array(
        [
            sum(x * x for basket in baskets for x in basket.get(item, ()))
            for item in range(6)
        ]
    )
    columns = (
        np.arange(6),
        (magnitudes > 0).sum(1),
        norms,
        magnitudes.sum(1),
        magnitudes.max(1),
        (magnitudes**2).sum(1),
    )
    return dict(zip(("id", *pairs.PROFILE_FIELDS), columns, strict=True))


@given(BASKETS, st.integers(1, 8), st.floats(0.05, 1.5))
@settings(max_examples=500, deadline=None, derandomize=True, database=None)
def test_pruning_preserves_similar_pair_totals_without_false_positives(
    baskets, baskets_per_task, threshold
):
    profiles = build_profiles(baskets)
    totals = Counter()
    for start in range(0, len(baskets), baskets_per_task):
        task_baskets = baskets[start : start + baskets_per_task]
        weights = [list(map(sum, basket.values())) for basket in task_baskets]
        score_lists = [
            [list(scores) if len(scores) > 1 else [] for scores in basket.values()]
            for basket in task_baskets
        ]
        multi_scores = pa.array(score_lists, pa.list_(pa.list_(pa.float64())))
        columns = {
            "ids": list(map(list, task_baskets)),
            "takes": weights,
            "gives": weights,
            "several": multi_scores,
        }
        batch = pairs.BasketBatch(
            pa.record_batch(columns | {"whole": [True] * len(task_baskets)}), profiles
        )
        candidates = batch.named(
            pairs.take_cells(sums := batch.sums(), batch.may_reach(sums, threshold)),
            ["owner", "other", "total"],
        )
        totals.update(
            {
                (min(a, b), max(a, b)): total
                for a, b, total in zip(*candidates.values(), strict=True)
            }
        )

    def filter_similar_pairs(dot_products: Counter) -> dict:
        return {
            pair: dot
            for pair, dot in dot_products.items()
            if dot >= threshold * np.sqrt(profiles["norm"][list(pair)].prod())
        }

    assert filter_similar_pairs(totals) == filter_similar_pairs(
        reference_dot_products(baskets)
    )


@pytest.mark.parametrize(
    ("enough", "most"), [(1, 1), (5, 40), (1000, 10), (1000, 1000)]
)
def test_block_totals_are_independent_of_buffer_thresholds(monkeypatch, enough, most):
    monkeypatch.setattr(pairs, "_ENOUGH_CELLS", enough)
    monkeypatch.setattr(pairs, "_MOST_CELLS", most)
    random_ids = np.random.default_rng(1).integers(0, 7, (9, 2, 20))
    task_outputs = [
        {"owner": left_ids, "other": right_ids << 40, "total": np.ones(20)}
        for left_ids, right_ids in random_ids
    ]
    chunks = pa.Table.from_batches(
        [pairs.parcels(cells, cells["owner"] % 3) for cells in task_outputs]
    ).sort_by("block")
    reduced = pairs.reduce_blocks(
        iter(chunks.to_batches(4)), ["owner", "other", "total"], pairs.summed
    )
    expected = Counter(
        pair
        for cells in task_outputs
        for pair in zip(cells["owner"], cells["other"], strict=True)
    )
    totals = [
        ((a, b), total)
        for cells in reduced
        for a, b, total in zip(*cells.values(), strict=True)
    ]
    assert sorted(totals) == sorted(expected.items())


def collect_shuffled_cells(join, threshold: float | None) -> Counter:
    cell_counts = Counter()
    for block, chunk in join.partial_sums(threshold).collect():
        cell_counts[block] += pairs.count_chunk_cells(chunk, fields=3)
    return cell_counts


def test_prunes_rare_popular_pairs_and_preaggregates_before_shuffle(spark):
    rows = [
        (user, item, 1.0) for user in range(1000) for item in (1, 2, 3, 100 + user // 2)
    ]
    join = similarity.build_item_pair_join(make_baskets_df(spark, rows))
    assert (
        collect_shuffled_cells(join, None).total() > 1500
        and collect_shuffled_cells(join, 0.1).total() <= 3 * 4
    )
    assert [row[2:] for row in collect_sorted(join.pairs(0.1))] == [(1000, 1000, 1)] * 3


def test_prefix_filter_prunes_pair_that_passes_norm_bound(spark):
    join = similarity.build_item_pair_join(
        make_baskets_df(spark, [(0, 1, 1.0), (0, 2, 9.0), (1, 1, 9.0), (2, 2, 1.0)])
    )
    assert [
        collect_shuffled_cells(join, threshold).total() for threshold in (0.1, 0.3)
    ] == [1, 0]


def test_norms_are_not_shuffled_when_only_norms_fit_broadcast_limit(spark):
    rows = [
        (user, user * step % 101, 1.0 + user % 7)
        for user in range(300)
        for step in range(1, 9)
    ]
    shuffle_bytes, results = [], []
    for broadcast_limit in (1 << 20, 2000, 0):
        with override_limits(spark, {Limit.BROADCAST_BYTES: broadcast_limit}):
            baskets = make_baskets_df(spark, rows)
            shuffle_bytes.append(
                sum(
                    len(row.parcel)
                    for row in similarity.build_item_pair_join(baskets)
                    .partial_sums(0.1)
                    .collect()
                )
            )
            results.append(
                collect_sorted(
                    similarity.explode_neighbour_lists(
                        baskets, similarity.find_nearest_items(baskets, Params())
                    )
                )
            )
    assert results[0] and results[0] == results[1] == results[2]
    assert max(shuffle_bytes[:2]) < 0.7 * shuffle_bytes[2]


def test_blocks_stay_balanced_with_hot_item(spark):
    rows = [
        (user, item, 1.0)
        for user in range(3000)
        for item in (0, 1 + user % 997, 1000 + user % 991)
    ]
    with override_limits(spark, {Limit.BLOCK_CELLS: 3000}):
        join = similarity.build_item_pair_join(make_baskets_df(spark, rows))
        cell_counts = collect_shuffled_cells(join, None)
    assert (
        len(cell_counts) == join.blocks > 15
        and max(cell_counts.values()) < 1.5 * cell_counts.total() / join.blocks
    )


def test_large_score_sets_are_paged_and_distributed(spark):
    scores = {
        1: -np.arange(1.0, 100_001),
        2: -np.arange(1.0, 41),
        3: [1.0, -2.0],
        4: [-5.0],
    }
    baskets = make_baskets_df(
        spark,
        [
            (7, item, score)
            for item, item_scores in scores.items()
            for score in item_scores
        ],
    )
    assert baskets.items().selectExpr("count(*)", "max(size(scores))").first() == (4, 0)

    dot_products = {
        (a, b): np.unique(np.outer(scores[a], scores[b])).sum()
        for a, b in combinations(scores, 2)
    }
    assert {
        row[:2]: row[2:4]
        for row in similarity.find_similar_pairs(baskets, 0.1).collect()
    } == {pair: (1, dot) for pair, dot in dot_products.items()}
    page_pairs, _ = score_products.build_page_pairs(baskets.paged_scores)
    partitioned_rows = (
        score_products.partition_products(page_pairs)
        .selectExpr("spark_partition_id()", "range", "size(products)")
        .collect()
    )
    for key_idx in (0, 1):
        product_counts = defaultdict(int)
        for row in partitioned_rows:
            product_counts[row[key_idx]] += row[2]
        assert max(product_counts.values()) < 0.4 * sum(product_counts.values())


@pytest.mark.parametrize("users", [10**5, 10**6, 10**7])
def test_block_size_is_bounded_regardless_of_user_count(spark, users):
    sizes = BasketSizes(items=20 * users, cells=400 * users, longest=20)
    assert (
        sizes.cells / PairJoin(make_df(spark, [], "ids array<bigint>"), sizes).blocks
        <= 1 << 20
    )


def test_large_basket_generates_pairs_in_batches(spark, monkeypatch):
    def pack_with_limit(cells, blocks, pack=pairs.parcels):
        if len(blocks) > 600_000:
            raise MemoryError(f"{len(blocks)} pairs at once")
        return pack(cells, blocks)

    monkeypatch.setattr(pairs, "parcels", pack_with_limit)
    ones_exprs = (
        f"array_repeat(1D, 1500) AS {name}"
        for name in ("takes", "gives", "audience", "norm")
    )
    basket_df = spark.range(1).selectExpr("sequence(1L, 1500L) AS ids", *ones_exprs)
    pairs_df = PairJoin(
        basket_df, BasketSizes(items=1500, cells=1500**2, longest=1500)
    ).pairs(floor=None)
    num_pairs = 1500 * 1499 // 2
    product_sum = sum(a * b for a, b in combinations(range(1, 1501), 2))
    assert pairs_df.selectExpr(
        "count(*)", "sum(total)", "sum(owner * other)"
    ).first() == (num_pairs, num_pairs, product_sum)
