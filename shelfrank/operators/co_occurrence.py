"""Exact similarity join: find the id pairs whose cosine similarity over all baskets meets a threshold (`floor`).

The input has one row per basket, of bounded length, with parallel arrays of integer `ids` and of:

* `takes` and `gives`: the basket contributes `takes[a] * gives[b]` to the pair (a, b), where a has the
  smaller (audience, id) and is the pair's *owner*. Null means no contribution;
* `several` (optional): the id's scores if it has more than one, else empty. If both a and b do, the basket contributes
  the sum of the distinct products of their scores instead. (Do not use nulls here: Spark takes quadratic time to
  convert a long run of null arrays to Arrow.)
* `apart` (optional): two ids that both have this flag are not paired.

An id's *magnitude* in a basket is the sum of its absolute scores. Its *profile* is its `audience` (an upper bound on
its basket count), its `norm`, and the sum (`bulk`), maximum (`peak`) and sum of squares (`mass`) of its magnitudes.
Profiles are broadcast if passed as a table, and are otherwise extra array columns of the baskets. In that case, a
norms-only table still avoids shuffling both norms with every pair. The `whole` flag indicates that a row holds
one basket's entire contribution to all pairs of its ids.

1. Tasks generate each basket's pairs map-side, once per pair, and compute partial sums by pair.
2. Before the shuffle they prune pairs that cannot meet the threshold. The *norm bound* applies Hölder's inequality to
   the profiles, which rules out pairing a rare id with a very popular one. The *prefix bound* treats the task's baskets
   as a prefix of both vectors with a known dot product, and applies the norms only to the rest (Anastasiu and Karypis,
   2014). Both also bound every partial sum, so a pair pruned by only some tasks still falls below the threshold.
3. The remaining sums are merged in their owner's block, where the threshold is applied. Popular ids own few pairs, and
   an owner whose baskets could overflow a block has its pairs salted across all blocks.
4. Only the qualifying pairs are symmetrized and shuffled a second time for ranking.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from shelfrank.functions import pairs
from shelfrank.functions.arrays import list_lengths, slice_by_budget
from shelfrank.functions.hashing import mix64
from shelfrank.functions.lookup import build_lookup
from shelfrank.functions.memory import BatchTransform, handing_back
from shelfrank.functions.sparse import Rule, select_cell_indices
from shelfrank.session import Limit, compute_chunk_count, compute_task_count

# Target sum of squared basket lengths per pair-generation batch.
_BATCH_CELLS = 1 << 20
# A block's memory cost, in list entries, per pair (two cells of the full product).
_ENTRIES_PER_CELL = 2


@dataclass(frozen=True)
class BasketSizes:
    """Upper bounds on the sum (`items`), sum of squares (`cells`) and maximum (`longest`) of basket lengths."""

    items: int
    cells: int
    longest: int

    def audience_within(self, cells: int) -> float:
        """Return an audience size up to which an id's baskets are guaranteed to total at most `cells` entries."""
        if self.items <= cells:
            return math.inf
        # The second bound follows from the Cauchy-Schwarz inequality.
        return max(cells // self.longest, cells**2 // self.cells)


class PairJoin:
    """Similarity self-join of `baskets`. `profiles` is a small table of `id` and the profile fields."""

    def __init__(
        self, baskets: DataFrame, sizes: BasketSizes, profiles: pa.Table | None = None
    ):
        spark = baskets.sparkSession
        cell_budget = min(
            Limit.WORKING_CELLS.of(spark),
            math.ceil(Limit.BLOCK_CELLS.of(spark) / _ENTRIES_PER_CELL),
        )
        self._baskets = baskets.filter("size(ids) > 1")
        self._crowd = sizes.audience_within(cell_budget)
        self.blocks = compute_chunk_count(spark, sizes.cells, cell_budget)
        self._fields = [
            "owner",
            "other",
            "total",
            *(["owner_norm", "other_norm"] if profiles is None else []),
        ]
        self._profiles: Broadcast = spark.sparkContext.broadcast(
            None if profiles is None else build_lookup(profiles)
        )

    def partial_sums(self, floor: float | None, counted: bool = False) -> DataFrame:
        """Compute map-side partial sums per pair, serialized as (block, parcel) rows for the first shuffle."""
        profiles = self._profiles
        num_blocks = self.blocks
        skew_threshold = self._crowd
        fields = self._fields + ["count"] * counted

        def aggregate_and_pack(batch: pairs.BasketBatch, part: slice) -> pa.RecordBatch:
            sums = batch.sums(part)
            if floor is not None:
                sums = pairs.take_cells(sums, batch.may_reach(sums, floor))
            cells = batch.named(sums, fields)
            is_skewed = batch.profiles["audience"][sums["owner"]] > skew_threshold
            hashes = mix64(cells["owner"].view(np.uint64))
            hashes[is_skewed] += mix64(cells["other"][is_skewed].view(np.uint64))
            return pairs.parcels(cells, hashes % num_blocks)

        def generate_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for record_batch in batches:
                for start, stop in slice_by_budget(
                    list_lengths(record_batch["ids"]).astype(np.int64) ** 2,
                    _BATCH_CELLS,
                ):
                    batch = pairs.BasketBatch(record_batch[start:stop], profiles.value)
                    yield from (
                        aggregate_and_pack(batch, part) for part in batch.parts()
                    )

        return self._baskets.mapInArrow(
            handing_back(generate_pairs), "block int, parcel binary"
        )

    def _by_block(
        self, packed_cells: DataFrame, transform: BatchTransform, schema: str
    ) -> DataFrame:
        num_tasks = compute_task_count(packed_cells.sparkSession, self.blocks)
        partitioned = packed_cells.repartitionById(
            num_tasks, "block"
        ).sortWithinPartitions("block")
        return partitioned.mapInArrow(handing_back(transform), schema)

    def pairs(self, floor: float | None) -> DataFrame:
        """Return one (owner, other, count, total, score) row per pair that meets `floor`, or per pair if it is None.

        `count` is the number of shared baskets. Without a threshold, only audiences and norms are needed.
        """
        profiles = self._profiles
        fields = [*self._fields, "count"]

        def score_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for cells in pairs.reduce_blocks(batches, fields, pairs.summed):
                cells["score"] = pairs.cosines(cells, profiles.value)
                filtered = pairs.take_cells(
                    cells,
                    select_cell_indices(
                        cells["owner"], cells["score"], Rule(floor=floor)
                    ),
                )
                yield pa.record_batch(filtered).select(
                    ["owner", "other", "count", "total", "score"]
                )

        schema = "owner bigint, other bigint, count bigint, total double, score double"
        return self._by_block(
            self.partial_sums(floor, counted=True), score_pairs, schema
        )

    def closest(self, rule: Rule) -> DataFrame:
        """Return each id's nearest neighbours as lists (owner, ids, scores), pruned by `rule`, which must have a limit."""
        profiles = self._profiles
        fields = self._fields
        num_blocks = self.blocks

        def filter_by_similarity(cells: pairs.Cells) -> pairs.Cells:
            threshold_rule = Rule(floor=rule.floor, decimals=rule.decimals)
            return pairs.take_cells(
                cells,
                select_cell_indices(
                    cells["owner"], pairs.cosines(cells, profiles.value), threshold_rule
                ),
            )

        def pack_by_owner(cells: pairs.Cells) -> pa.RecordBatch:
            return pairs.parcels(
                cells, mix64(cells["owner"].view(np.uint64)) % num_blocks
            )

        # Use `map` because loop variables would keep every intermediate array in memory into the task's next block.
        def symmetrize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filtered = map(
                filter_by_similarity, pairs.reduce_blocks(batches, fields, pairs.summed)
            )
            return map(
                pack_by_owner,
                map(
                    lambda cells: pairs.symmetrize_cells(cells, profiles.value, rule),
                    filtered,
                ),
            )

        def rank_neighbours(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_cells = pairs.reduce_blocks(
                batches, fields, lambda cells: pairs.best(cells, profiles.value, rule)
            )
            return map(
                lambda cells: pairs.cells_to_lists(cells, profiles.value), top_cells
            )

        symmetrized = self._by_block(
            self.partial_sums(rule.floor), symmetrize, "block int, parcel binary"
        )
        return self._by_block(
            symmetrized,
            rank_neighbours,
            "owner bigint, ids array<bigint>, scores array<double>",
        )
