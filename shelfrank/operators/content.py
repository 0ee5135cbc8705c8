"""Title-based item matching, and channel item recommendations from users' seed items."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import vectors
from shelfrank.functions.scalars import double_literal
from shelfrank.functions.sparse import Rule
from shelfrank.operators.blending import Terms, blend, stage_lists
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.nearest import BroadcastIndex, TiledIndex, build_index
from shelfrank.operators.staging import Staged, stage
from shelfrank.operators.title_vectors import TitleEncoder
from shelfrank.params import COSINE_DECIMALS, Params
from shelfrank.session import Limit, compute_chunk_count, compute_task_count


class TitleMatcher:
    """Finds the channel items whose titles are most similar to the query titles."""

    def __init__(self, encoder: TitleEncoder, channel_titles: DataFrame):
        self.encoder = encoder
        self.channel = build_index(encoder.candidates(channel_titles))

    def match(self, titles: DataFrame, k: int) -> DataFrame:
        """Return each item's top `k` channel items, ranked by the maximum cosine similarity between their titles."""
        return self.channel.nearest(self.encoder.queries(titles), k)


def stage_match_candidates(
    channel_index: BroadcastIndex | TiledIndex, items: Staged, k: int, min_weight: float
) -> Staged:
    """Stage candidate lists that contain each item's top `k` matches for any weight of at least `min_weight`.

    `items` has (owner, vector). A small weight can turn close cosine scores into ties, which are broken by id,
    so each list is extended until its last score is clearly below the score at rank `k`. An item with a zero
    vector scores exactly 0 against every candidate, so its list needs no extension.
    """
    tolerance = 10.0**-COSINE_DECIMALS * (1 + 1 / min_weight)
    queries = items.frame
    list_size = k + 1
    resolved_lists = []
    while True:
        lists = stage(channel_index.nearest(queries, list_size))
        unresolved = lists.frame.filter(
            f"get(scores, {list_size - 1}) >= get(scores, {k - 1}) - {double_literal(tolerance)}"
        )
        nonzero_owners = queries.filter(vectors.is_nonzero("vector")).select("owner")
        tied_owners = stage(
            join_dimension(
                nonzero_owners,
                unresolved.select("owner"),
                "owner",
                "left_semi",
                lists.bytes,
            ).distinct()
        )
        if not tied_owners.rows:
            return stage_lists(
                reduce(DataFrame.unionByName, resolved_lists, lists.frame)
            )
        resolved_lists.append(
            join_dimension(lists.frame, tied_owners, "owner", "left_anti")
        )
        queries = join_dimension(queries, tied_owners, "owner", "left_semi")
        list_size = 4 * list_size


def build_seeds(pairs: Staged, per_user: int) -> Terms:
    """Convert distinct (uid, gid) pairs, such as picks, to equal-weight seeds. Each user has at most `per_user`."""
    return Terms(
        pairs.frame.selectExpr("uid AS owner", "gid AS via", "1D AS weight"),
        pairs.rows,
        per_user,
    )


def top_matches_per_user(
    seeds: Terms, matches: Staged, k: int, explained: bool = False
) -> DataFrame:
    """Return ranked lists of each user's top `k` channel items across all their seeds.

    Each seed's top `k` weighted matches are sufficient: they outrank its other matches and are all candidates
    for the user. Each title is therefore compared with the channel once, rather than once per user.
    """
    return blend(
        seeds, matches, Rule(limit=k, decimals=COSINE_DECIMALS), "max", explained
    )


def weighted_matches(
    picks: Staged,
    items: Staged,
    channel_index: BroadcastIndex | TiledIndex,
    params: Params,
) -> DataFrame:
    """Return explained `top_matches_per_user` for the picks in `items`, weighted by score over the user's maximum."""
    titled_picks = join_dimension(
        picks.frame,
        items.frame.selectExpr("owner AS gid").distinct(),
        "gid",
        "left_semi",
        items.bytes,
    )
    weight_sql = "score / max(score) OVER (PARTITION BY uid) AS weight"
    seeds = stage(
        titled_picks.selectExpr("uid AS owner", "gid AS via", weight_sql),
        least="min(weight)",
    )
    matches = stage_match_candidates(
        channel_index, items, params.list_size, seeds.measures["least"] or 1
    )
    return top_matches_per_user(
        Terms(seeds.frame, seeds.rows, params.picks),
        matches,
        params.list_size,
        explained=True,
    )


def build_user_vectors(seeds: Terms, word_sums: Staged, dimensions: int) -> DataFrame:
    """Return (owner, vector), with the same direction as the mean word vector of the user's seed titles."""
    spark = seeds.frame.sparkSession
    num_tasks = compute_task_count(
        spark, compute_chunk_count(spark, seeds.total, Limit.TASK_ROWS.of(spark))
    )
    seed_vectors = join_dimension(seeds.frame, word_sums, "via").repartition(
        num_tasks, "owner"
    )
    return seed_vectors.groupBy("owner").agg(
        F.expr(f"{vectors.weighted_vector_sum('sums', dimensions)} AS vector")
    )
