import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from reelstar.llm.queries import simhash_components
from reelstar.llm.simhash import find_hamming_edges, find_near_duplicates
from reelstar.llm.union_find import find_components
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    make_unique_text,
    reference_components,
    split_words,
)


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [xxh64_intdigest(b" ".join(words[pos : pos + 3]), 42) for pos in starts]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def brute_force_clusters(fingerprints, radius):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return reference_components(fingerprints, edges)


def test_components_match_brute_force_comparison(documents):
    base = make_unique_text("base", 1500)
    texts = make_corpus(
        base,
        base.replace("a", "A"),
        *(f"{base} {make_unique_text(n, n)}" for n in range(1, 12)),
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    actual = collect_by_id(
        find_near_duplicates(documents(texts)), "fingerprint", "component_id"
    )
    assert {doc_id: row[0] % 2**64 for doc_id, row in actual.items()} == fingerprints
    assert {doc_id: row[1] for doc_id, row in actual.items()} == brute_force_clusters(
        fingerprints, 2
    )
    assert len({row[1] for row in actual.values()}) < len(set(fingerprints.values()))


@pytest.mark.parametrize(
    "count, radius, tile_size", [(1, 3, 8), (400, 0, 4), (400, 2, 4), (10**12, 2, 1024)]
)
def test_connects_all_pairs_within_hamming_radius_regardless_of_tiling(
    spark, count, radius, tile_size
):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < 400:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([0, 1, 2, 2, 3, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    rows = [
        (node, value - (value >> 63 << 64)) for node, value in enumerate(fingerprints)
    ]
    fingerprints_df = spark.createDataFrame(rows, "node bigint, fingerprint bigint")
    edges = find_hamming_edges(fingerprints_df, count, radius, tile_size).collect()
    assert reference_components(range(400), edges) == brute_force_clusters(
        dict(enumerate(fingerprints)), radius
    )


def test_union_find_merges_components_across_partitions(spark):
    random_nodes = random.Random(0).sample(range(1000, 2000), 150)
    edges = [
        *((node, node + 1) for node in range(-50, 100)),
        *zip(random_nodes, random_nodes[1:]),
        *((leaf, 9999) for leaf in range(3000, 3100)),
        *[(500, 501), (501, 500), (700, 700)],
    ]
    components_df = find_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), links_per_task=40
    )
    nodes = {node for edge in edges for node in edge} - {700}
    assert dict(components_df.collect()) == reference_components(nodes, edges[:-1])


def test_empty_input_returns_no_rows(no_documents):
    assert find_near_duplicates(no_documents).count() == 0


def test_job_formats_fingerprints_as_hex(spark, corpus_dir):
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    assert collect_by_id(
        simhash_components(spark, corpus_dir), "fingerprint", "component_id"
    ) == {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force_clusters(fingerprints, 2).items()
    }
