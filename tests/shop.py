"""A small e-commerce dataset covering edge cases. All IDs, titles and malformed payloads are synthetic test data."""

import json
import random
from datetime import datetime, timedelta

from tests.helpers import make_click

START = datetime(2024, 3, 1)
DICTIONARY_WORDS = [
    "红茶",
    "绿茶",
    "茶杯",
    "茶杯垫",
    "陶瓷",
    "玻璃",
    "水壶",
    "礼盒",
    " 保温 ",
    "",
    "红茶",
    "USB线",
]
STOP_WORDS = ["的", " THE", "", "包邮"]
TITLE_FRAGMENTS = [
    *DICTIONARY_WORDS[:9],
    "的",
    "The",
    "包邮",
    "500ML",
    "Café",
    "ＸＬ",
    "垫",
    "（",
    "😀",
    "\t",
    "Acme",
    "x²",
]
VOCABULARY = [
    "红茶",
    "绿茶",
    "茶杯",
    "茶杯垫",
    "陶瓷",
    "玻璃",
    "水壶",
    "保温",
    "500ml",
    "acme",
    "的",
    "unused",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, with nulls, duplicates, near-identical IDs, a hot item and a shared account."""
    rng = random.Random(seed)
    users = [f"u{n}" for n in range(24)] + ["U1", "u1 ", "用户😀"]
    items = [f"g{n}" for n in range(24)] + ["G1", "007", "7", "商品"]

    def random_item():
        return "g0" if rng.random() < 1 / 3 else rng.choice(items)

    def random_timestamp():
        offset = timedelta(
            days=rng.randrange(0, 28, 3), minutes=rng.randrange(90, 200, 10)
        )
        return (
            None
            if rng.random() < 0.05
            else START + offset + timedelta(microseconds=rng.choice([0, 0, 1]))
        )

    def random_title():
        return "".join(
            rng.choice(TITLE_FRAGMENTS) + rng.choice(["", "", " "])
            for _ in range(rng.randrange(7))
        )

    def random_recommendations():
        return json.dumps(
            [
                {"gid": rng.choice(channel_ids + items), "score": rng.random()}
                for _ in range(4)
            ]
        )

    def with_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 8)
        return rng.sample(rows, len(rows))

    channel_ids = [f"c{n}" for n in range(34)] + items[:3]
    clicks = [
        make_click(n, rng.choice(users), random_item(), random_timestamp())
        for n in range(220)
    ]
    clicks += [
        make_click(f"guest{n}", "guest", random_item(), random_timestamp())
        for n in range(1001)
    ]
    clicks += [
        make_click("alone", "loner", "unique", random_timestamp()),
        make_click("number", "u2", 7, random_timestamp()),
    ]
    clicks += [
        ("click:null", None),
        ("click:cut", '{"userkey":"u1","gid":"g'),
        ("Click:1", clicks[0][1]),
    ]
    clicks += [
        make_click("empty", "", "g1"),
        make_click("flag", "u1", True),
        ("click:list", "[1]"),
        ("session:1", "x"),
    ]
    scores = [0.5, 1.0, 2.0, 4.0, 5.0, 0.0, -1.0]
    prefs = [
        (rng.choice(users), random_item(), rng.choice(scores), random_timestamp())
        for _ in range(420)
    ]
    prefs += [("guest", random_item(), 3.0, random_timestamp()) for _ in range(1001)]
    prefs += [
        (None, "g1", 1.0),
        ("u1", None, 1.0),
        ("u1", "g1", None),
        ("u1", "g1", float("nan")),
    ]
    prefs += [("u1", "g2", float("inf")), ("grump", "g1", -1.0), ("u1", "ignored", 0.0)]
    calls = [
        ("predict", rng.choice([*users, "guest", "guest", "nobody", None]))
        for _ in range(60)
    ]
    keys = ["click:1", "click:2", "click:null", "click:*", "session:1", None]
    calls += [(operation, rng.choice(keys)) for operation in ["get", "del", "GET"] * 6]
    edge_case_titles = [(None, "红茶"), ("g1", "绿茶 玻璃"), ("g2", None), ("g3", "的")]
    edge_case_payloads = [
        "",
        "[]",
        "null",
        '[{"gid":"c1"',
        '{"gid":"c1"}',
        '[null,7,{"gid":1},{"gid":"c2","score":"1"}]',
    ]
    stored_payloads = [random_recommendations() for _ in range(9)] + edge_case_payloads
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(36)]
    vectors += [vectors[0], [0.0] * 64, None, [1.0], [None] * 64, [float("nan")] * 64]
    return {
        "click_store": with_duplicates(clicks),
        "user_prefs": with_duplicates(prefs),
        "test_clicks": with_duplicates(
            [(rng.choice([*users, "new", None]), random_item()) for _ in range(60)]
            + [("u1",)]
        ),
        "goods_info": with_duplicates(
            [(gid, random_title()) for gid in [*items[:-3], "unique"]]
            + edge_case_titles
        ),
        "goods_channel": with_duplicates(
            [(gid, random_title()) for gid in channel_ids] + edge_case_titles
        ),
        "word_vectors": [(w, [rng.gauss(0, 1) for _ in range(100)]) for w in VOCABULARY]
        + [("礼盒", [0.0] * 100)],
        "word_dictionary": [(word,) for word in DICTIONARY_WORDS],
        "stop_words": [(word,) for word in STOP_WORDS],
        "recommend_store": list(
            zip(["gone", "guest", *users], stored_payloads, strict=False)
        ),
        "recommend_batches": with_duplicates(
            [
                (uid, random_recommendations(), run)
                for run in (3, 1, 2)
                for uid in rng.sample(users, 9)
            ]
        ),
        "store_requests": [
            (request_id, *call, random_timestamp())
            for request_id, call in enumerate(calls)
        ],
        "orders": [(order, rng.choice([None, *range(5, 15)])) for order in range(30)],
        "lineitem": with_duplicates(
            [
                (
                    rng.randrange(33),
                    rng.choice([None, *range(5, 20)]),
                    rng.choice([None, *scores]),
                )
                for _ in range(120)
            ]
        ),
        "embeddings": list(enumerate(vectors)),
    }
