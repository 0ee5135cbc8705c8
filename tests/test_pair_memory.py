"""Peak memory of a pair join task must not grow with the number of blocks. All pairs are synthetic."""

import numpy as np
import pytest

from shelfrank.functions import pairs
from shelfrank.functions.arrays import list_lengths
from shelfrank.functions.sparse import Rule
from shelfrank.operators import co_occurrence
from shelfrank.operators.co_occurrence import BasketSizes, PairJoin
from tests.helpers import make_df, numpy_within

PAIRS_PER_BLOCK = 500_000
LIMIT = 500


@pytest.fixture
def steps(spark, monkeypatch) -> list:
    """Capture the join's task functions for pair generation, mirroring and ranking."""
    task_funcs = []
    monkeypatch.setattr(
        co_occurrence, "handing_back", lambda func: task_funcs.append(func) or func
    )
    PairJoin(make_df(spark, [], "ids array<bigint>"), BasketSizes(2, 4, 2)).closest(
        Rule(LIMIT, floor=0.1)
    )
    return task_funcs


def make_full_block(block_id: int):
    """Build a block where each item has 100 neighbours: the hot item 0 and 99 that no other item shares."""
    indices = block_id * PAIRS_PER_BLOCK + np.arange(PAIRS_PER_BLOCK)
    ones = np.ones(PAIRS_PER_BLOCK)
    ids = {
        "owner": 1 + indices // 100,
        "other": np.where(indices % 100, (1 << 33) + indices, 0),
    }
    return pairs.parcels(
        ids | {"total": ones, "owner_norm": ones, "other_norm": ones},
        np.full(PAIRS_PER_BLOCK, block_id),
    )


@pytest.mark.parametrize("blocks", [1, 3])
def test_mirroring_releases_memory_after_each_step_and_block(steps, blocks):
    (_, mirror, _), batches = steps, [
        make_full_block(block_id) for block_id in range(blocks)
    ]
    with numpy_within(135):
        num_cells = sum(
            pairs.count_chunk_cells(chunk.as_py(), 5)
            for batch in mirror(iter(batches))
            for chunk in batch["parcel"]
        )
    assert num_cells == blocks * (2 * PAIRS_PER_BLOCK - PAIRS_PER_BLOCK // 100 + LIMIT)


@pytest.mark.parametrize("blocks", [1, 3])
def test_ranking_releases_memory_after_each_block(steps, blocks):
    (_, _, rank), batches = steps, [
        make_full_block(block_id) for block_id in range(blocks)
    ]
    with numpy_within(70):
        num_entries = sum(
            list_lengths(batch["ids"]).sum() for batch in rank(iter(batches))
        )
    assert num_entries == blocks * PAIRS_PER_BLOCK
