"""Test contamination detection against a brute-force sliding-window search."""

import random
import re

from shelfrank.llm.decontamination import drop_contaminated, measure_contamination
from tests.helpers import make_df, recorded_plans, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split_words(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        size = min(13, len(item_words := split_words(item_text)))
        ngrams = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        0 < 20 * len(hit_positions) >= len(words),
    )


def test_matches_reference_for_any_passage_length_and_position(spark, either_plan):
    rng = random.Random(1)
    items = [
        (n, random_text(f"item{n}", size))
        for n, size in enumerate([40, 25, 14, 13, 12, 5, 3])
    ]
    items += [items[0], (7, items[1][1]), (8, "İK"), (9, "ünï"), (10, "night, water")]
    items += [(None, "no id"), (11, None), (12, "?")]

    def generate_passage() -> str:
        words = rng.choice(items[:7])[1].split()
        excerpt = rng.choice([" ", ", ", "\n_"]).join(
            words[rng.choice([0, 0, 1, 9]) :][: rng.choice([12, 13, 99])]
        )
        return rng.choice(
            [excerpt, excerpt.upper(), random_text(rng.random(), rng.randrange(150))]
        )

    rows = [
        *EDGE_CASE_ROWS,
        (99, "No-ID"),
        *((n, " ".join(generate_passage() for _ in range(n % 5))) for n in range(90)),
    ]
    df = with_conflicting_columns(make_documents(spark, rows), "n_hit", "words", "key")
    actual = measure_contamination(
        df, make_df(spark, items, BENCHMARK_SCHEMA)
    ).collect()
    expected = [
        (*row, *["extra"] * 3, *reference_contamination(row[1], items)) for row in rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_drops_at_five_percent_threshold_without_python_udfs(spark):
    rows = [
        (1, "leak " + random_text(1, 19)),
        (2, "leak " + random_text(1, 20)),
        (3, None),
        (3, None),
        (None, "leak"),
    ]
    with recorded_plans() as plans:
        clean_df = drop_contaminated(
            make_documents(spark, rows),
            make_df(spark, [(1, "Leak!")], BENCHMARK_SCHEMA),
        ).checkpoint()
    assert collect_sorted(clean_df) == rows[1:4]
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))


def test_empty_tables(spark):
    empty_benchmark = make_df(spark, [], BENCHMARK_SCHEMA)
    benchmark = make_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
    assert collect_sorted(
        measure_contamination(make_documents(spark, [(1, "a b")]), empty_benchmark)
    ) == [(1, "a b", 2, 0, [], False)]
    assert measure_contamination(make_documents(spark, []), benchmark).collect() == []
