"""Local and distributed connected components using union-find."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, xxhash64

from reelstar.operators.joins import lookup
from reelstar.operators.tasks import Batches, map_batches
from reelstar.session import stage, stage_and_count

EDGE_SCHEMA = "a bigint, b bigint"
EDGES_PER_TASK = 1_000_000


def find_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return nodes, nodes[parent]


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return a forest with the same connectivity, as a 2 x N array of (root, node) edges."""
    nodes, roots = find_roots(src, dst)
    return np.stack([roots, nodes])[:, roots != nodes]


def edges_to_batch(edges: list[np.ndarray]) -> pa.RecordBatch:
    """Concatenate `spanning_edges` results into a record batch with `EDGE_SCHEMA`."""
    src, dst = np.concatenate([np.zeros((2, 0), np.int64), *edges], axis=1)
    return pa.record_batch({"a": src, "b": dst})


def find_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` connected to another, with its smallest reachable node as `component`.

    Each task merges its partition of the edges into trees. Trees that share a node form a smaller
    graph, which is solved recursively. Trees are relabelled with a one-to-one hash at each level,
    so a long chain shrinks by a constant factor regardless of how its nodes are numbered.
    """
    edges, n_edges = stage_and_count(edges.toDF("a", "b").filter(col("a") != col("b")))
    n_partitions = ceil(n_edges / links_per_task)
    if n_partitions <= 1:
        return stage(_local_components(edges.coalesce(1)))

    partitioned = edges.repartitionByRange(n_partitions, "a", "b")
    trees = stage(
        _local_components(partitioned).select(
            "node", xxhash64("component").alias("tree")
        )
    )
    min_trees = stage(trees.groupBy("node").agg(F.min("tree").alias("home")))
    tree_edges = lookup(trees, min_trees, "node").select("home", "tree").distinct()
    tree_labels = find_components(tree_edges, links_per_task).toDF("home", "label")
    labelled = stage(
        lookup(min_trees, tree_labels, "home", "left").withColumn(
            "label", coalesce("label", "home")
        )
    )
    component_ids = labelled.groupBy("label").agg(F.min("node").alias("component"))
    return stage(lookup(labelled, component_ids, "label").select("node", "component"))


def _local_components(edges: DataFrame) -> DataFrame:
    def label_partition(batches: Batches) -> Batches:
        if buffered := list(batches):
            src, dst = (
                column.to_numpy() for column in pa.Table.from_batches(buffered).columns
            )
            yield pa.record_batch(list(find_roots(src, dst)), ["node", "component"])

    return map_batches(edges, label_partition, "node bigint, component bigint")
