"""User-based collaborative filtering transfers compactly encoded item IDs. The clicks are synthetic."""

import random

from shelfrank import Params
from shelfrank.operators import collaborative
from shelfrank.operators.interactions import count_interactions
from tests.helpers import make_df, collect_sorted


def test_item_lists_replicated_per_neighbour_use_encoded_ids(spark, monkeypatch):
    rng = random.Random(1)
    original_blend = collaborative.blend
    list_bytes = []
    a, b, c = sorted(rng.randbytes(200).hex() for _ in range(3))

    def blend_spy(terms, lists, rule):
        list_bytes.append(lists.bytes)
        return original_blend(terms, lists, rule)

    monkeypatch.setattr(collaborative, "blend", blend_spy)
    clicks = [("u", a, 1.0), ("v", c, 1.0), ("v", b, 1.0), ("v", a, 1.0)]
    interaction_counts = count_interactions(
        make_df(spark, clicks, "uid string, gid string, score double")
    )
    recommendations_df = collaborative.recommend_user_based(
        interaction_counts, Params()
    )
    assert collect_sorted(recommendations_df) == [
        ("u", 1, b, 0.57735),
        ("u", 2, c, 0.57735),
    ]
    assert max(list_bytes) < len(a)
