"""Test collaborative filtering against hand-computed examples and a brute-force reference implementation."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from shelfrank import Params
from shelfrank.operators import collaborative, similarity
from shelfrank.operators.baskets import build_baskets
from shelfrank.operators.interactions import (
    sum_repeated_interactions,
    build_inverted_index,
    filter_eligible_rows,
    count_interactions,
)
from tests.helpers import make_df, collect_sorted


def parse_interactions(spark, text: str):
    """Parse shorthand into a DataFrame: `u1:A5,B u2:A` becomes the rows (u1, A, 5), (u1, B, 1) and (u2, A, 1)."""
    users = (user.split(":") for user in text.split())
    rows = [
        (uid, g, float(score or 1))
        for uid, items in users
        for g, score in re.findall(r"([A-Z])(-?\d*)", items)
    ]
    return make_df(spark, rows, "uid string, gid string, score double")


def format_recommendations(recommendations) -> str:
    items_by_user = defaultdict(list)
    for uid, _, gid, score in collect_sorted(recommendations):
        items_by_user[uid].append(f"{gid}{score:.7g}")
    return " ".join(f"{uid}:{','.join(items)}" for uid, items in items_by_user.items())


@pytest.mark.parametrize(
    ("given", "history", "expected"),
    [
        pytest.param(
            "u1:A,B u2:A,B,C u3:B,C u4:D",
            100,
            "u1:C1.612372,A1,B1 u2:A1,B1,C1 u3:A1.612372,B1,C1",
            id="a user whose goods have no neighbours gets nothing",
        ),
        pytest.param(
            "u1:A5,B4,C3 u2:A1,C1",
            2,
            "u1:C8.869884,A1,B1 u2:B1.944278,A1,C1",
            id="an abandoned good may come back",
        ),
        pytest.param(
            "u1:A1,B0 u2:A1,B1",
            100,
            "u1:B2,A1 u2:A1,B1",
            id="an ignored good is a source but not used",
        ),
        pytest.param(
            "u1:A5,B4,A3 u2:A1,B1,C1",
            2,
            "u1:B1,C0.717101 u2:A1,B1,C0.304218",
            id="a good both used and abandoned",
        ),
        pytest.param("u1:A1,B0 u2:A1,B0", 100, "", id="a zero norm gives no pair"),
    ],
)
def test_recommendations_match_hand_computed_examples(spark, given, history, expected):
    assert (
        format_recommendations(
            collaborative.recommend_items(
                count_interactions(parse_interactions(spark, given)),
                Params(history=history),
            )
        )
        == expected
    )


def test_duplicate_interactions_affect_only_norms_unless_summed(spark):
    raw_df = parse_interactions(spark, "u1:A,A,B u2:A,B")
    for input_df, dot, cosine in (
        (raw_df, 2, 0.816497),
        (sum_repeated_interactions(raw_df), 3, 0.948683),
    ):
        pairs = similarity.find_similar_pairs(
            build_baskets(count_interactions(input_df), Params()), 0.1
        )
        assert collect_sorted(pairs) == [("A", "B", 2, dot, cosine)]


def test_zero_scores_count_toward_cooccurrence_regardless_of_basket_size(spark):
    interactions = parse_interactions(
        spark, "u1:A,B u2:A,B0 long:A0,B0,C,D0,E0,F0,G0,H0,I0 u3:C,D"
    )
    baskets = build_baskets(count_interactions(interactions), Params(max_prefs=2))
    assert baskets.most_pages == 3
    assert collect_sorted(similarity.find_similar_pairs(baskets, 0.1)) == [
        ("A", "B", 3, 1, 0.707107),
        ("C", "D", 2, 1, 0.707107),
    ]


def test_visit_counts_include_ineligible_users(spark):
    interactions = parse_interactions(spark, "crawler:A,B,C,D u1:A,E,A-1 grump:E0,F0")
    eligible_df = filter_eligible_rows(interactions, Params(max_prefs=3, min_visits=3))
    assert collect_sorted(eligible_df) == [("u1", "A", -1.0), ("u1", "A", 1.0)]


@pytest.mark.parametrize(
    "bad",
    [
        {"picks": 0},
        {"list_size": 0},
        {"neighbours": -1},
        {"history": 0},
        {"min_cosine": 0},
    ],
)
def test_rejects_invalid_params(bad):
    with pytest.raises(ValueError, match=next(iter(bad))):
        Params(**bad)


def brute_force_recommendations(
    rows: list[tuple], params: Params
) -> tuple[list[tuple], list[tuple]]:
    """Compute the expected (neighbour rows, recommendation rows) in plain Python."""
    visits = Counter(gid for _, gid, _ in rows)
    by_user = defaultdict(list)
    for uid, gid, score in rows:
        by_user[uid].append((gid, score))
    liked = {
        uid: [g for _, g in sorted((-s, g) for g, s in entries if s > 0)]
        for uid, entries in by_user.items()
    }
    eligible = {
        uid: [
            (gid, score) for gid, score in entries if visits[gid] >= params.min_visits
        ]
        for uid, entries in by_user.items()
        if params.min_prefs <= len(liked[uid]) <= params.max_prefs
    }
    squared_norms = Counter()
    dot_products = Counter()
    similarities = defaultdict(dict)
    for entries in eligible.values():
        for gid, score in entries:
            squared_norms[gid] += score**2
        for a, b, product in {
            (a, b, x * y) for a, x in entries for b, y in entries if a != b
        }:
            dot_products[a, b] += product
    for (a, b), dot in dot_products.items():
        if (
            squared_norms[a] * squared_norms[b]
            and round(dot / math.sqrt(squared_norms[a] * squared_norms[b]), 9)
            >= params.min_cosine
        ):
            similarities[a][b] = dot / math.sqrt(squared_norms[a] * squared_norms[b])

    def get_top_k(scores: dict, k: int, decimals: int) -> list[tuple]:
        return sorted(
            scores.items(), key=lambda entry: (-round(entry[1], decimals), entry[0])
        )[:k]

    def to_ranked_rows(lists: dict) -> list[tuple]:
        return sorted(
            (key, rank, g, round(s, 6))
            for key, entries in lists.items()
            for rank, (g, s) in enumerate(entries, 1)
        )

    neighbours, recommendations = {}, {}
    for gid, entries in similarities.items():
        neighbours[gid] = [
            (other, cosine / max(entries.values()))
            for other, cosine in get_top_k(entries, params.neighbours, 9)
        ]
    for uid, entries in eligible.items():
        history_items, truncated_items = (
            liked[uid][: params.history],
            liked[uid][params.history :],
        )
        seeds = {
            (gid, score)
            for gid, score in entries
            if gid in neighbours and gid not in truncated_items
        }
        totals = Counter({gid: 1.0 for gid, _ in seeds})
        for gid, score in seeds:
            totals.update(
                {
                    other: weight * score
                    for other, weight in neighbours[gid]
                    if other not in history_items
                }
            )
        recommendations[uid] = get_top_k(totals, params.picks, 6)
    return to_ranked_rows(neighbours), to_ranked_rows(recommendations)


@pytest.mark.parametrize("ids", ["string", "bigint"])
def test_skewed_random_interactions_match_brute_force(spark, either_plan, ids):
    rng = random.Random(ids)
    cast_id = str if ids == "string" else int
    scores = [-3.0, -1.0, 0.0, 1.0, 2.0, 4.0]
    rows = [
        (rng.randrange(30), rng.choice([0, rng.randrange(25)]), rng.choice(scores))
        for _ in range(300)
    ]
    # Add an eligible user whose non-positive scores span several basket pages, and a user far above max_prefs.
    rows += [(98, rng.randrange(40), rng.choice(scores[:3])) for _ in range(70)] + [
        (98, g, 2.0) for g in range(5)
    ]
    rows += [(99, rng.randrange(40), 1.0) for _ in range(150)]
    rows = [(cast_id(uid), cast_id(gid), score) for uid, gid, score in rows]
    params = Params(
        picks=4,
        neighbours=6,
        history=3,
        min_cosine=0.05,
        min_prefs=2,
        max_prefs=7,
        min_visits=4,
    )

    baskets = build_baskets(
        count_interactions(make_df(spark, rows, f"uid {ids}, gid {ids}, score double")),
        params,
    )
    neighbours = similarity.build_neighbour_lists(baskets, params, ranked=True)
    expected_neighbours, expected_recommendations = brute_force_recommendations(
        rows, params
    )
    assert baskets.most_pages > 2
    assert (
        collect_sorted(similarity.explode_neighbour_lists(baskets, neighbours.frame))
        == expected_neighbours
    )
    assert (
        collect_sorted(collaborative.score_users(baskets, neighbours, params))
        == expected_recommendations
    )


def test_inverted_index_splits_duplicate_rows_across_pages(spark, either_plan):
    interactions = parse_interactions(spark, "u2:A1,B2 u1:A3,A0,A0,A0,A0,A0 u3:A1")
    assert collect_sorted(
        build_inverted_index(count_interactions(interactions), Params(), page_size=3)
    ) == [
        ("A", 1, ["u1", "u1", "u1"], [0, 0, 0]),
        ("A", 2, ["u1", "u1", "u1"], [0, 0, 3]),
        ("A", 3, ["u2", "u3"], [1, 1]),
        ("B", 1, ["u2"], [2]),
    ]
