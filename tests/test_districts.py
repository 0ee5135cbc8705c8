"""Tests for inverted file (IVF) search, where a query is shuffled once for all nearby cells it probes. Vectors are synthetic."""

import numpy as np
import pyarrow as pa

from shelfrank.functions.arrays import to_vector_column
from shelfrank.functions.dense import PartitionedCandidates


def test_query_searches_only_probed_cells():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 4))
    queries = rng.normal(size=(3, 4))
    cell_ids = np.arange(60) % 6
    candidates = PartitionedCandidates(
        pa.table(
            {"id": np.arange(60), "vector": to_vector_column(points), "home": cell_ids}
        ),
        False,
    )
    probes = [[0, 4], [9], [5]]
    batch = pa.record_batch(
        {
            "owner": ["a", "b", "c"],
            "vector": to_vector_column(queries),
            "probes": probes,
        }
    )
    rankings = (-queries @ points.T).argsort()
    expected = [
        ranking[np.isin(cell_ids[ranking], probed_cells)][:12].tolist()
        for ranking, probed_cells in zip(rankings, probes, strict=True)
    ]
    assert (
        pa.Table.from_batches(candidates.nearest([batch], 12))["ids"].to_pylist()
        == expected
    )
    assert pa.Table.from_batches(candidates.nearest([batch[1:2]], 12))[
        "ids"
    ].to_pylist() == [[]]
