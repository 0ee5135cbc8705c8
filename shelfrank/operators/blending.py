"""Blend many short lists into one per owner: a sparse matrix product, pruned to each row's top cells.

A user's recommendations are the weighted sum of their items' neighbour lists, and their final list is the
maximum over their seeds' matches. *Terms* (owner, via, weight) specify which lists an owner references, where
`via` joins to the list's owner. Each entry contributes `weight * score` to the cell (owner, id). Optional columns:

* `barred`: an id that receives no contribution from this owner's lists. An exclusion-only term has a null weight.
* `bonus`: a contribution to the cell (owner, via), even if barred, provided that `via` has a list.

Two strategies produce the same result. Normally, owners are partitioned into blocks of bounded size, each list
is sent once to every block that needs it, and a task multiplies its block and emits only the cells left after
pruning (Gustavson's row-wise product). The far larger unpruned product is never shuffled, and even a list
referenced by a third of all owners costs one copy per block. Owners too large for a block fall back to a join
and an aggregation by cell, which are distributed across the whole cluster.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType

from shelfrank.functions.memory import hand_back
from shelfrank.functions.scalars import to_fixed_point
from shelfrank.functions.sparse import Rule, blend_block
from shelfrank.operators.joins import join_dimension, salted_join
from shelfrank.operators.ranking import (
    filter_cells_to_lists,
    lists_schema,
    with_prefix_sum,
)
from shelfrank.operators.staging import Staged, stage
from shelfrank.session import Limit, compute_chunk_count, compute_task_count

# An owner is too large for a block if its lists could exceed this multiple of a task's working-cell limit.
_SHARES_PER_OWNER = 2


@dataclass(frozen=True)
class Terms:
    """A DataFrame of terms, read more than once, with upper bounds on its total and per-owner row counts."""

    frame: DataFrame
    total: int
    per_owner: int


def stage_lists(lists: DataFrame) -> Staged:
    """Stage bounded-length lists (owner, ids, scores) with the statistics that `blend` uses to size its blocks."""
    return stage(lists, entries="sum(size(ids))", longest="max(size(ids))")


def blend(
    terms: Terms,
    lists: Staged,
    rule: Rule,
    combine: str = "sum",
    explained: bool = False,
) -> DataFrame:
    """Aggregate each cell's contributions by "sum" or "max", prune by `rule` and return lists (owner, ids, scores).

    `explained` adds the arrays `counts` (number of contributing terms), and `top_vias` and `top_amounts`
    (the largest contributor, with ties broken by the smaller via).
    """
    terms_df = terms.frame
    max_length = max(1, lists.measures["longest"])
    max_block_terms = max(1, Limit.BLOCK_CELLS.of(terms_df.sparkSession) // max_length)
    max_owner_terms = min(
        max_block_terms,
        max(
            1,
            _SHARES_PER_OWNER
            * Limit.WORKING_CELLS.of(terms_df.sparkSession)
            // max_length,
        ),
    )
    if terms.per_owner > max_owner_terms:
        large_owners = stage(
            terms_df.groupBy("owner")
            .count()
            .where(f"count > {max_owner_terms}")
            .drop("count")
        )
        if large_owners.rows:
            regular_terms = Terms(
                join_dimension(terms_df, large_owners, "owner", "left_anti"),
                terms.total,
                max_owner_terms,
            )
            large_owner_lists = _blend_by_cell(
                join_dimension(terms_df, large_owners, "owner", "left_semi"),
                lists,
                rule,
                combine,
                explained,
            )
            return _blend_by_block(
                regular_terms, lists, max_block_terms, rule, combine, explained
            ).unionByName(large_owner_lists)
    return _blend_by_block(terms, lists, max_block_terms, rule, combine, explained)


def _assign_blocks_by_hash(
    terms: Terms, lists: Staged, max_block_terms: int, rule: Rule
) -> tuple[DataFrame, int]:
    """Hash owners into blocks when all lists fit in one task. Return the terms with `block`, and the block count.

    An owner with a single term may retain an entire list, so blocks are also bounded by their output cell count.
    """
    spark = terms.frame.sparkSession
    num_blocks = compute_chunk_count(spark, terms.total, Limit.TASK_ROWS.of(spark))
    if lists.measures["entries"] > Limit.BLOCK_CELLS.of(spark):
        num_blocks = max(num_blocks, math.ceil(terms.total / max_block_terms))
    cell_budget = Limit.WORKING_CELLS.of(spark)
    max_length = lists.measures["longest"]
    max_owner_cells = rule.limit or lists.measures["entries"]
    if terms.total * min(max_length, max_owner_cells) > num_blocks * cell_budget:
        owner_sizes = terms.frame.groupBy("owner").agg(
            F.expr(f"least(count(weight) * {max_length}, {max_owner_cells}) AS kept")
        )
        (max_output_cells,) = owner_sizes.selectExpr("coalesce(sum(kept), 0)").first()
        num_blocks = max(
            num_blocks, compute_chunk_count(spark, max_output_cells, cell_budget)
        )
    return (
        terms.frame.selectExpr(
            "*", f"int(pmod(xxhash64(owner), {num_blocks})) AS block"
        ),
        num_blocks,
    )


def _assign_blocks_by_load(terms: Terms, lists: Staged) -> tuple[DataFrame, int]:
    """Like `_assign_blocks_by_hash` for any lists: sort owners and split them by the entries they actually reference.

    A list's `mark` is the MinHash of its ids: the more two lists overlap, the likelier they share it (Broder,
    1997). Owners are sorted by their most frequent `mark`, then by the MinHash of their vias. This co-locates
    similar owners in a block, where they share one copy of each list.
    """
    spark = terms.frame.sparkSession
    cell_budget = min(Limit.WORKING_CELLS.of(spark), Limit.BLOCK_CELLS.of(spark))
    min_term_load = math.ceil(cell_budget / Limit.TASK_ROWS.of(spark))
    minhash_sql = "array_min(transform(ids, id -> hash(id))) AS mark"
    list_stats = lists.frame.selectExpr(
        "owner AS via", "size(ids) AS entries", minhash_sql
    )
    term_stats = join_dimension(
        terms.frame.selectExpr("owner", "nvl2(weight, via, NULL) AS via"),
        list_stats,
        "via",
        "left",
    )
    aggregates = [
        f"sum(greatest(entries, {min_term_load})) AS load",
        "mode(mark, true) AS by_ids",
        "min(hash(via)) AS by_vias",
    ]
    owner_stats = stage(
        term_stats.groupBy("owner").agg(*map(F.expr, aggregates)), load="sum(load)"
    )
    num_blocks = compute_chunk_count(spark, owner_stats.measures["load"], cell_budget)
    load_per_block = max(1, math.ceil(owner_stats.measures["load"] / num_blocks))
    sort_columns = ["by_ids", "by_vias", "owner"]
    cumulative_loads = with_prefix_sum(
        owner_stats.frame.selectExpr("*", "0 AS line"), "line", sort_columns, "load"
    )
    assignments = cumulative_loads.selectExpr(
        "owner", f"int(total_before DIV {load_per_block}) AS block"
    )
    return join_dimension(terms.frame, assignments, "owner"), num_blocks


def _blend_by_block(
    terms: Terms,
    lists: Staged,
    max_block_terms: int,
    rule: Rule,
    combine: str,
    explained: bool,
) -> DataFrame:
    spark = terms.frame.sparkSession
    lists_fit_in_task = lists.measures["entries"] <= Limit.WORKING_CELLS.of(spark)
    assigned_terms, num_blocks = (
        _assign_blocks_by_hash(terms, lists, max_block_terms, rule)
        if lists_fit_in_task
        else _assign_blocks_by_load(terms, lists)
    )
    num_tasks = compute_task_count(spark, num_blocks)

    # Track which blocks need each list in bitmasks of 64 blocks each.
    first_block_sql = "block DIV 64 * 64" if num_blocks > 64 else "0L"
    block_masks = assigned_terms.where("weight IS NOT NULL").groupBy(
        "via", F.expr(f"{first_block_sql} AS first")
    )
    block_masks = block_masks.agg(
        F.expr("bit_or(shiftleft(1L, block % 64)) AS needing")
    )
    lists_by_via = lists.frame.selectExpr("owner AS via", "ids", "scores")
    if num_blocks <= max_block_terms:
        joined = block_masks.join(lists_by_via.hint("merge"), "via")
    else:
        joined = salted_join(
            block_masks, lists_by_via, "via", "inner", math.ceil(max_block_terms / 64)
        )
    replicated_lists = (
        joined.selectExpr(
            "*", f"explode(sequence(0, {min(num_blocks, 64) - 1})) AS bit"
        )
        .where("getbit(needing, bit) = 1")
        .selectExpr("via AS name", "ids", "scores", "int(first + bit) AS target")
    )

    column_types = {field.name: field.dataType for field in terms.frame.schema}
    explanation_types = (
        {
            "counts": LongType(),
            "top_vias": column_types["via"],
            "top_amounts": DoubleType(),
        }
        if explained
        else {}
    )
    schema = lists_schema(
        column_types["owner"],
        lists.frame.schema["ids"].dataType.elementType,
        **explanation_types,
    )
    arrow_schema = to_arrow_schema(schema)

    def multiply_block(block_terms: pa.Table, block_lists: pa.Table) -> pa.Table:
        blended = blend_block(block_terms, block_lists, combine, rule, arrow_schema)
        hand_back()
        return blended

    return (
        assigned_terms.repartitionById(num_tasks, "block")
        .groupBy("block")
        .cogroup(
            replicated_lists.repartitionById(num_tasks, "target").groupBy("target")
        )
        .applyInArrow(multiply_block, schema)
    )


def _blend_by_cell(
    terms: DataFrame, lists: Staged, rule: Rule, combine: str, explained: bool
) -> DataFrame:
    def select_contributions(df: DataFrame, id_sql: str, amount_sql: str) -> DataFrame:
        top_struct = f"struct(-{to_fixed_point(amount_sql, rule.decimals)} AS cost, via, {amount_sql} AS amount) AS top"
        return df.selectExpr(
            "owner",
            f"{id_sql} AS id",
            f"{amount_sql} AS score",
            "1L AS count",
            top_struct,
        )

    def aggregate_cells(df: DataFrame) -> DataFrame:
        aggregates = [
            f"{combine}(score) AS score",
            "sum(count) AS count",
            "min(top) AS top",
        ]
        return df.groupBy("owner", "id").agg(*map(F.expr, aggregates))

    lists_by_via = lists.frame.selectExpr("owner AS via", "ids", "scores")
    joined = join_dimension(
        terms.where("weight IS NOT NULL"), lists_by_via, "via", most_bytes=lists.bytes
    )
    entries = joined.selectExpr("*", "explode(arrays_zip(ids, scores)) AS entry")
    cells = aggregate_cells(
        select_contributions(entries, "entry.ids", "weight * entry.scores")
    )
    if "barred" in terms.columns:
        exclusions = (
            terms.where("barred IS NOT NULL")
            .selectExpr("owner", "barred AS id")
            .distinct()
        )
        cells = cells.join(exclusions.hint("merge"), ["owner", "id"], "left_anti")
    if "bonus" in terms.columns:
        cells = aggregate_cells(
            cells.unionByName(
                select_contributions(joined.where("bonus IS NOT NULL"), "via", "bonus")
            )
        )
    explained_cells = cells.selectExpr(
        "*", "top.via AS top_via", "top.amount AS top_amount"
    )
    return filter_cells_to_lists(
        explained_cells, rule, ["count", "top_via", "top_amount"] if explained else []
    )
