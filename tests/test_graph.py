"""Test the graph jobs against in-memory reference implementations."""

import random
from collections import defaultdict
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from reelstar.operators import graph
from reelstar.session import get_shared_dir
from tests.support import assert_rows, make_df

EDGE_SCHEMA = "member bigint, group bigint"


def build_adjacency(memberships):
    neighbors = defaultdict(set)
    for member, group in memberships:
        neighbors[member].add((group,))
        neighbors[(group,)].add(member)
    return neighbors


def search(neighbors, start):
    """Return the distance from `start` to each reachable member using breadth-first search."""
    depths, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in neighbors[node]:
            if neighbor not in depths:
                depths[neighbor] = depths[node] + 1
                queue.append(neighbor)
    return {node: depth // 2 for node, depth in depths.items() if depth % 2 == 0}


def reference_pagerank(neighbors, iterations):
    scores = dict.fromkeys(neighbors, 1.0)
    for _ in range(iterations):
        scores = {
            v: 0.15 + 0.85 * sum(scores[u] / len(neighbors[u]) for u in neighbors[v])
            for v in neighbors
        }
    return [
        (v, len(neighbors[v]), score)
        for v, score in scores.items()
        if not isinstance(v, tuple)
    ]


@pytest.fixture(scope="module")
def credits(definitions):
    nconst_by_key = dict(definitions.rows("gold_dim_name", "name_key, nconst"))
    key_pairs = definitions.rows("gold_dim_principals", "name_key, title_key")
    return [(nconst_by_key[name_key], title_key) for name_key, title_key in key_pairs]


def test_each_long_chain_forms_one_connected_component(spark):
    members = random.Random(2).sample(range(3000), 3000)
    chains = [members[:2000], members[2000:2999], members[2999:]]
    edges = [(member, member) for member in members]
    edges += [edge for chain in chains for edge in pairwise(chain)]
    components = defaultdict(set)
    for member, component in graph.connected_components(
        make_df(spark, edges, EDGE_SCHEMA)
    ).collect():
        components[component].add(member)
    assert sorted(components.values(), key=len, reverse=True) == list(map(set, chains))


def test_bfs_distances_are_correct_after_level_compaction(spark, monkeypatch):
    monkeypatch.setattr(graph, "LEVELS_PER_TABLE", 3)
    edges = [(member, member + offset) for member in range(6) for offset in (0, 1)] + [
        (50, 50)
    ]
    distances_df = graph.shortest_distances(
        make_df(spark, edges, EDGE_SCHEMA), spark.range(1).toDF("member")
    )
    assert_rows(distances_df, [*((member, member) for member in range(6)), (50, None)])


def test_bfs_materializes_only_reachable_nodes(spark):
    chain = [(member, member + offset) for member in range(8) for offset in (0, 1)]
    edges_df = make_df(
        spark,
        chain + [(member, 100 + member % 7) for member in range(100, 5100)],
        EDGE_SCHEMA,
    )
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    existing_files = set(shared_dir.glob("staged-*/*.parquet"))

    distances_df = graph.shortest_distances(edges_df, spark.range(1).toDF("member"))

    assert (distances_df.count(), distances_df.dropna().count()) == (5008, 8)
    new_files = set(shared_dir.glob("staged-*/*.parquet")) - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) <= 3 * 8


def test_pagerank_with_hubs_and_odd_iteration_count(spark):
    edges = [(0, group) for group in range(30)] + [
        (member, member % 7) for member in range(1, 40)
    ]
    scores_df = graph.pagerank(
        make_df(spark, edges, EDGE_SCHEMA), steps=3, damping=0.85, hub_degree=10
    )
    assert_rows(scores_df, reference_pagerank(build_adjacency(edges), 3))
