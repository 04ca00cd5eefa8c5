import random
from itertools import combinations

import numpy as np

from reelstar.llm.line_dedup import remove_lines, find_duplicate_lines
from reelstar.llm.minhash import LineSimilarity
from reelstar.llm.shared_keys import ENTRIES_PER_BATCH, find_shared_keys
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    make_corpus,
    make_unique_text,
    reference_components,
    split_words,
)


def mutate_line(line, seed, n_changes):
    words, rng = line.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), n_changes):
        words[pos] = make_unique_text(rng.random(), 1)
    return " ".join(words)


def shingles(line):
    return {line[pos : pos + 8] for pos in range(max(len(line) - 7, 1))}


def jaccard(left, right):
    n_shared = len(left & right)
    return n_shared / (len(left) + len(right) - n_shared)


def test_removed_lines_match_brute_force_comparison(documents):
    boilerplate = make_unique_text("motto", 30)
    chain = [make_unique_text("chain", 60)]
    for seed in range(15):
        chain.append(mutate_line(chain[-1], seed, 2))
    lines = [
        *chain,
        *(mutate_line(boilerplate, seed % 25, 1 + seed % 4) for seed in range(60)),
        *[boilerplate] * 9,
    ]
    lines += [
        *(make_unique_text(seed, 12) for seed in range(20)),
        "x",
        "",
        "short",
        "shorts",
    ]
    random.Random(1).shuffle(lines)
    texts = make_corpus(
        *("\n".join(lines[i : i + 3]) for i in range(0, len(lines), 3)), boilerplate
    )

    shingles_by_line = {
        (doc_id, line_no): shingles(line)
        for doc_id, text in texts.items()
        for line_no, line in enumerate((text or "").split("\n"))
        if split_words(line)
    }
    pairs = (
        pair
        for pair in combinations(shingles_by_line, 2)
        if jaccard(*map(shingles_by_line.get, pair)) >= 0.8
    )
    canonical_keys = reference_components(shingles_by_line, pairs)
    expected_duplicates = {
        key: canonical for key, canonical in canonical_keys.items() if key != canonical
    }

    # Single-row LSH bands put dissimilar lines into large buckets, exercising every comparison path.
    docs_df = documents(texts)
    duplicates_df = find_duplicate_lines(
        docs_df, LineSimilarity(bands=8, band_rows=1), tile_lines=7
    )
    assert sorted(map(tuple, duplicates_df.collect())) == sorted(
        a + b for a, b in expected_duplicates.items()
    )

    deduplicated_df = remove_lines(docs_df, duplicates_df, count_as="n_removed")
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_removed",
    ]
    actual = collect_by_id(deduplicated_df, "text", "n_removed", "gone")
    for doc_id, text in texts.items():
        doc_lines = (text or "").split("\n")
        retained = [
            line
            for line_no, line in enumerate(doc_lines)
            if (doc_id, line_no) not in expected_duplicates
        ]
        assert actual.pop(doc_id) == (
            text and "\n".join(retained),
            len(doc_lines) - len(retained),
            "gone",
        )
    assert not actual


def test_lsh_bands_collide_only_for_similar_lines():
    similarity = LineSimilarity()
    lines = [make_unique_text(seed, 40) for seed in range(3000)]
    near_duplicates = [mutate_line(line, seed, 2) for seed, line in enumerate(lines)]
    scores = np.array(
        [jaccard(shingles(a), shingles(b)) for a, b in zip(lines, near_duplicates)]
    )
    keys = similarity.band_keys(lines)
    is_candidate = (keys == similarity.band_keys(near_duplicates)).any(axis=0)
    near_threshold = (scores >= 0.8) & (scores < 0.83)
    assert near_threshold.sum() > 500 and is_candidate[near_threshold].mean() > 0.99
    assert len(np.unique(keys)) == keys.size


def test_finds_shared_keys_within_and_across_partitions(spark):
    def extract_keys(batch):
        ids = batch["doc_id"].to_numpy()
        skewed_keys = np.where(ids % 3, ids + 9000, -1)
        keys = np.concatenate([ids % 700, ids + 5000, ids + 5000, skewed_keys])
        return keys * 0x1E3779B97F4A7C15, np.tile(ids, 4)

    docs_df = spark.range(1000, numPartitions=4).selectExpr(
        "id AS doc_id", "'' AS text"
    )
    owners = [
        row.owner
        for row in find_shared_keys(
            docs_df, extract_keys, 5 * ENTRIES_PER_BATCH
        ).collect()
    ]
    assert sorted(owners) == sorted(
        [*range(300), *range(700, 1000), *range(0, 1000, 3)]
    )


def test_empty_input_returns_no_rows(no_documents):
    assert remove_lines(no_documents, find_duplicate_lines(no_documents)).count() == 0
