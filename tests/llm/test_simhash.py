"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from shelfrank.llm import simhash
from shelfrank.operators.staging import stage
from shelfrank.session import Limit
from tests.helpers import make_df, override_limits, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_conflicting_columns,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_components(nodes, edges) -> dict[int, set[int]]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def reference_groups(fingerprints: set[int], max_distance: int) -> dict[int, set[int]]:
    return reference_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ],
    )


@pytest.mark.parametrize(
    ("distance", "block_cells"),
    [(4, 1 << 24), (4, 40_000), (3, 1 << 24), (1, 1 << 24), (0, 64)],
)
def test_spanning_edge_components_match_brute_force(spark, distance, block_cells):
    rng = random.Random(distance)

    def flip_random_bits(bits: int, count: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    hashes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    hashes += [flip_random_bits(hashes[5], rng.randint(1, 4)) for _ in range(100)]
    for _ in range(200):
        hashes.append(flip_random_bits(rng.choice(hashes), rng.randint(1, 6)))
    fingerprints = set(map(signed, hashes))
    with override_limits(spark, {Limit.BLOCK_CELLS: block_cells}):
        staged = stage(
            make_df(spark, [(value,) for value in fingerprints], "fingerprint bigint")
        )
        edges = simhash.find_spanning_edges(staged, distance).collect()
    assert reference_components(fingerprints, edges) == reference_groups(
        fingerprints, distance
    )


@pytest.fixture(scope="module")
def rows():
    base = random_text("base", 1500)
    near_duplicates = [(10 + n, base.replace("house", f"flat{n}", 1)) for n in range(6)]
    return [
        *EDGE_CASE_ROWS,
        *near_duplicates,
        (3, base.upper()),
        (None, base),
        (4, "Two\twords"),
        (5, "two words"),
        (6, "É"),
        (7, "é"),
    ]


def test_near_duplicate_groups_match_brute_force(spark, rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups({value for _, value in fingerprints}, 4)

    def get_min_doc_id(fingerprint: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in groups[fingerprint] and doc_id
            ),
            default=None,
        )

    actual = simhash.find_near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, rows), "fingerprint", "key")
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        ((*row, get_min_doc_id(row[1])) for row in fingerprints), key=repr
    )
    assert sum(row.component_id == 3 for row in actual) > 4


def test_deduplication_keeps_one_row_per_group(spark, either_plan):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (1, "other"),
        (1, "same id"),
        (3, "A B"),
        (None, "a b"),
        (None, None),
        (None, None),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows), "key", "row"),
        max_distance=0,
    )
    expected = [(None, None), (1, "other"), (1, "same id"), (2, "a b")]
    assert collect_sorted(deduplicated_df) == [
        (*row, *["extra"] * 3) for row in expected
    ]


def test_handles_empty_input_and_rejects_invalid_max_distance(spark):
    assert simhash.find_near_duplicate_groups(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_distance"):
        simhash.find_near_duplicate_groups(make_documents(spark, []), max_distance=7)
