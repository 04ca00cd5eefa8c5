"""Graph algorithms on a bipartite membership graph, where a shared group connects its members.

`edges` holds distinct, materialized rows of two 64-bit ids, `member` and `group`. Member pairs are
never enumerated, so the cost of a group is linear in its size. Intermediate state is staged as
tables in shared storage between iterations, so it survives executor loss.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from reelstar.operators.frames import measure, union_all
from reelstar.operators.joins import lookup
from reelstar.operators.sizing import shuffle_partitions
from reelstar.session import stage, stage_and_count

# Number of PageRank iterations per query, and number of BFS levels compacted into one table.
STEPS_PER_QUERY = 10
LEVELS_PER_TABLE = 32

# A node is treated as skewed if its degree exceeds both this and the number of edges per core.
HUB_DEGREE = 500_000

# Maximum number of node scores in a single task's hash table.
MAX_HASH_JOIN_NODES = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `member` with the id of its connected `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node takes the minimum
    random label within two hops, and the edges are rewritten to connect the labels. The graph
    shrinks by a constant factor per iteration, so even very long paths converge quickly.
    """
    group_leaders = edges.groupBy("group").agg(F.min("member").alias("leader"))
    contracted, edge_count = _stage_distinct_edges(
        lookup(edges, group_leaders, "group"), "member", "leader"
    )

    levels = [
        edges.select("member")
        .distinct()
        .select("member", "member")
        .toDF("node", "label")
    ]
    while edge_count:
        labels = stage(_min_neighbour_labels(contracted, seed=len(levels)))
        levels.append(labels)
        for endpoint in ("a", "b"):
            contracted = lookup(
                contracted, labels.toDF(endpoint, f"label_{endpoint}"), endpoint
            )
        contracted, edge_count = _stage_distinct_edges(contracted, "label_a", "label_b")

    # A component id is the level at which it contracted to a single node, plus that node's label.
    # Propagate the ids from the last (smallest) level back to the original members.
    components = None
    for level, labels in reversed(list(enumerate(levels))):
        component_id = struct(lit(level).alias("level"), "label")
        if components is not None:
            labels = lookup(
                labels, components.toDF("label", "component"), "label", "left"
            )
            component_id = coalesce("component", component_id)
        components = labels.select("node", component_id)
    return components.toDF("member", "component")


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    adjacency = edges.union(edges.select("b", "a")).toDF("node", "near")
    # xxhash64 is one-to-one on a single 64-bit value, so node labels cannot collide.
    random_label = least(xxhash64(lit(seed), "node"), xxhash64(lit(seed), "near"))
    one_hop_labels = (
        adjacency.groupBy("node").agg(F.min(random_label)).toDF("near", "label")
    )
    return (
        lookup(adjacency, one_hop_labels, "near")
        .groupBy("node")
        .agg(F.min("label").alias("label"))
    )


def _stage_distinct_edges(df: DataFrame, src: str, dst: str) -> tuple[DataFrame, int]:
    edges = df.select(least(src, dst).alias("a"), greatest(src, dst).alias("b"))
    return stage_and_count(edges.filter(col("a") != col("b")).distinct())


def shortest_distances(edges: DataFrame, start: DataFrame) -> DataFrame:
    """Return each `member` with its minimum hop count from `start`, or null if unreachable.

    The breadth-first search stages only each level's new members and their groups. A level's
    neighbours are in the same or an adjacent level, so only the last two must be excluded as visited.
    """
    frontier = previous_frontier = start.select("member").distinct()
    levels = []
    for distance in count():
        levels.append(frontier.withColumn("distance", lit(distance)))
        if (distance + 1) % LEVELS_PER_TABLE == 0:
            levels[-LEVELS_PER_TABLE:] = [stage(union_all(levels[-LEVELS_PER_TABLE:]))]
        groups = stage(
            lookup(edges, frontier, "member", "left_semi").select("group").distinct()
        )
        neighbours = (
            lookup(edges, groups, "group", "left_semi").select("member").distinct()
        )
        next_frontier, next_size = stage_and_count(
            neighbours.join(frontier.union(previous_frontier), "member", "left_anti")
        )
        if not next_size:
            return (
                edges.select("member")
                .distinct()
                .join(union_all(levels), "member", "left")
            )
        previous_frontier = frontier
        frontier = next_frontier


def pagerank(
    edges: DataFrame, steps: int, damping: float, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Return each `member` with its `degree` and PageRank `score` in the member-group graph.

    Scores are scaled so that every node starts at 1. The graph is bipartite, so each iteration
    only computes the side that the next iteration reads.
    """
    # Each join would infer its own null filter. A common filter lets them reuse one shuffle.
    edges = edges.filter(isnotnull("member") & isnotnull("group"))
    degree = F.count("*").alias("degree")
    degrees = {side: edges.groupBy(side).agg(degree) for side in ("member", "group")}
    degree_stats = measure(
        union_all(
            df.select(lit(side).alias("side"), "degree") for side, df in degrees.items()
        ),
        ends=F.sum("degree"),
        **{side: F.max(when(col("side") == side, col("degree"))) for side in degrees},
    )
    edges_per_core = (
        (degree_stats["ends"] or 0)
        / 2
        / edges.sparkSession.sparkContext.defaultParallelism
    )

    use_hash_join = degree_stats[
        "row_count"
    ] <= MAX_HASH_JOIN_NODES * shuffle_partitions(edges)
    src, dst = ("member", "group") if steps % 2 == 0 else ("group", "member")
    scores = degrees[src].withColumn("score", lit(1.0))
    contribution = (col("score") / col("degree")).alias("share")
    new_score = ((1 - damping) + damping * F.sum("share")).alias("score")
    for step in range(steps):
        if step and step % STEPS_PER_QUERY == 0:
            scores = stage(scores)
        contributions = scores.select(src, contribution).hint(
            "shuffle_hash" if use_hash_join else "merge"
        )
        # Without skew, reuse the aggregation's partitioning for the join to save a shuffle.
        is_skewed = (degree_stats[src] or 0) > max(hub_degree, edges_per_core)
        messages = (
            lookup(edges, contributions, src)
            if is_skewed
            else edges.join(contributions, src)
        )
        scores = messages.groupBy(dst).agg(degree, new_score)
        src, dst = dst, src
    return scores
