"""Iterative algorithms on user and item graphs. Iterations are staged, which also truncates their lineage."""

from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import vectors
from shelfrank.functions.scalars import double_literal
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.staging import Staged, stage, stage_as_table
from shelfrank.params import require_at_least
from shelfrank.session import Limit, compute_chunk_count, compute_task_count

# After this many passes, the nodes still being pruned are assumed to form long, low-degree chains.
_SIMPLE_PRUNING_PASSES = 4
# With more steps per query plan, the planning overhead outweighs the savings on checkpoints.
_STEPS_PER_CHECKPOINT = 4


def _peel(pairs: pa.Table) -> pa.Table:
    """Return the items removed by k-core peeling, assuming that only the given pairs can be dropped."""
    slack, adjacency = {}, defaultdict(list)
    for row in pairs.to_pylist():
        user = ("user", row["uid"])
        item = ("good", row["gid"])
        slack[user], slack[item] = row["user_slack"], row["good_slack"]
        adjacency[user].append(item)
        adjacency[item].append(user)
    removed = [node for node in slack if slack[node] < 0]
    for node in removed:
        for neighbour in adjacency[node]:
            slack[neighbour] -= 1
            if slack[neighbour] == -1:
                removed.append(neighbour)
    return pa.table(
        {
            "gid": pa.array(
                [node_id for node_type, node_id in removed if node_type == "good"],
                pairs["gid"].type,
            )
        }
    )


def _find_cascading_removals(
    pairs: DataFrame,
    item_degrees: Staged,
    min_items: int,
    min_users: int,
    most_slack: int,
) -> DataFrame:
    """Find items outside the k-core by fully peeling the low-slack pairs in parallel, bounded partitions.

    Each partition assumes that all other pairs remain, so it has no false positives, and any items it misses are
    found in the next pass. Connected pairs are co-located where they fit, which avoids one pass per edge of a chain.
    """
    spark = pairs.sparkSession
    rows_per_task = Limit.TASK_ROWS.of(spark)
    slack_exprs = [
        f"goods - {min_items} AS user_slack",
        f"users - {min_users} AS good_slack",
    ]
    with_slack = join_dimension(pairs, item_degrees, "gid").selectExpr(
        "uid", "gid", "xxhash64('user', uid) AS node", *slack_exprs
    )
    low_slack_pairs = stage(
        with_slack.filter(
            f"good_slack < 0 OR greatest(user_slack, good_slack) <= {most_slack}"
        )
    )
    components = connected_components(
        low_slack_pairs.frame.selectExpr("node", "xxhash64('good', gid)")
    )
    num_partitions = compute_chunk_count(spark, low_slack_pairs.rows, rows_per_task)
    num_splits_sql = f"ceil(group_size * {min_items + most_slack} / {rows_per_task})"
    partition_sql = f"pmod(hash(group_id, pmod(hash(node, {most_slack}), {num_splits_sql})), {num_partitions}) AS part"
    with_partition = join_dimension(
        low_slack_pairs.frame, components, "node"
    ).selectExpr("*", partition_sql)
    grouped = with_partition.repartitionById(
        compute_task_count(spark, num_partitions), "part"
    ).groupBy("part")
    return grouped.applyInArrow(_peel, pairs.select("gid").schema.toNullable())


def bipartite_k_core(pairs: DataFrame, min_items: int, min_users: int) -> DataFrame:
    """Return the largest set of (uid, gid) pairs in which every user and item meets its minimum degree.

    The number of pairs per user must be bounded, as it is for eligible users.
    """
    require_at_least(1, min_goods=min_items, min_users=min_users)
    below_min_sql = f"users < {min_users}"
    for iteration in count(1):
        retained_users = (
            pairs.groupBy("uid")
            .agg(F.expr("collect_set(gid) AS gids"))
            .filter(f"size(gids) >= {min_items}")
        )
        pairs = stage(retained_users).frame.selectExpr(
            "uid", "size(gids) AS goods", "explode(gids) AS gid"
        )
        item_degrees = stage(
            pairs.groupBy("gid").agg(F.expr("count(*) AS users")),
            weak=f"count_if({below_min_sql})",
        )
        if not item_degrees.measures["weak"]:
            break
        items_to_remove = item_degrees.frame.filter(below_min_sql).select("gid")
        if iteration > _SIMPLE_PRUNING_PASSES:
            # Raise the slack threshold on each pass to follow more densely connected chains.
            cascading = _find_cascading_removals(
                pairs,
                item_degrees,
                min_items,
                min_users,
                most_slack=iteration - _SIMPLE_PRUNING_PASSES,
            )
            items_to_remove = items_to_remove.union(cascading).distinct()
        pairs = join_dimension(
            pairs, items_to_remove, "gid", "left_anti", item_degrees.bytes
        )
    return pairs.drop("goods")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, group_id, group_size) for edges (a, b). Each component's id is its smallest node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour with the
    lowest hash. This shrinks the graph by a constant factor regardless of its diameter, and is repeated
    until no edges remain. Each hash seed is used for two consecutive levels, which a star graph needs to collapse.
    """
    spark = edge_list.sparkSession
    edges = stage(edge_list.toDF("a", "b"))
    levels = []
    while edges.rows or not levels:
        seed = len(levels) // 2
        num_tasks = compute_chunk_count(spark, edges.rows, Limit.TASK_ROWS.of(spark))
        lower_hash_node_sql = (
            f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS lower"
        )
        endpoints = edges.frame.selectExpr(
            "explode(array(a, b)) AS node", lower_hash_node_sql
        )
        parents = endpoints.groupBy("node").agg(
            F.expr(f"min_by(lower, xxhash64(lower, {seed})) AS parent")
        )
        parent_map = stage(parents.coalesce(num_tasks))
        source_mapped = join_dimension(
            edges.frame.toDF("node", "b"), parent_map, "node"
        ).selectExpr("parent AS a", "b AS node")
        contracted = join_dimension(source_mapped, parent_map, "node").filter(
            "a != parent"
        )
        remaining_edges = contracted.selectExpr(
            "least(a, parent) AS a", "greatest(a, parent) AS b"
        ).distinct()
        edges = stage_as_table(remaining_edges.coalesce(num_tasks))
        levels.append(parent_map)

    roots = levels.pop().frame.toDF("node", "root")
    for parent_map in reversed(levels):
        with_roots = join_dimension(
            parent_map.frame,
            roots.toDF("parent", "root"),
            "parent",
            "left",
            parent_map.bytes,
        )
        roots = with_roots.selectExpr("node", "coalesce(root, parent) AS root")
    members = stage(roots)
    components = members.frame.groupBy("root").agg(
        F.expr("min(node) AS group_id"), F.expr("count(*) AS group_size")
    )
    return join_dimension(
        members.frame, components, "root", most_bytes=members.bytes
    ).drop("root")


def compute_pagerank(neighbours: DataFrame, steps: int, damping: float) -> DataFrame:
    """Compute PageRank over neighbour lists as (owner, weight), running exactly `steps` steps from uniform weights."""
    require_at_least(1, steps=steps)
    if not 0 <= damping <= 1:
        raise ValueError(f"damping must lie between 0 and 1, got {damping}")
    spark = neighbours.sparkSession
    normalized_scores_sql = vectors.normalize_by_sum("scores")
    staged = stage(
        neighbours.selectExpr("owner", "ids", f"{normalized_scores_sql} AS shares"),
        links="sum(size(ids))",
    )
    uniform_weight = 1 / max(1, staged.rows)
    # Partition and cache the links once, so that each step shuffles only the weights.
    num_tasks = compute_task_count(
        spark,
        compute_chunk_count(
            spark, staged.measures["links"], Limit.BLOCK_CELLS.of(spark)
        ),
    )
    links = staged.frame.repartition(num_tasks, "owner").persist()
    try:
        weights = links.selectExpr(
            "owner", f"{double_literal(uniform_weight)} AS weight"
        )
        for step in range(1, steps + 1):
            # Add a zero-weight self-loop so that items without incoming links keep their rows.
            weights = (
                links.join(
                    weights.repartition(num_tasks, "owner").hint("shuffle_hash"),
                    "owner",
                )
                .selectExpr(
                    "weight",
                    "shares",
                    "posexplode(array_append(ids, owner)) AS (position, receiver)",
                )
                .groupBy(F.expr("receiver AS owner"))
                .agg(
                    F.expr(
                        "coalesce(sum(weight * get(shares, position)), 0D) AS received"
                    )
                )
                .selectExpr(
                    "owner",
                    f"{double_literal((1 - damping) * uniform_weight)} + {double_literal(damping)} * received AS weight",
                )
            )
            if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
                weights = stage(weights).frame
        return weights
    finally:
        links.unpersist()
