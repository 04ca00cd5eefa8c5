import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, lit, nullif

from reelstar.llm.queries import balanced_shards
from reelstar.llm.sharding import GroupRange, minimax_cuts, shard_documents
from reelstar.operators import sizing
from tests.llm.support import CONFLICTING_COLUMNS, make_corpus, make_unique_text


def optimal_max_shard_size(sizes, n_shards):
    @cache
    def minimax_size(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        ends = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), minimax_size(end, remaining_shards - 1))
            for end in ends
        )

    return minimax_size(0, n_shards)


def shard_totals(rows):
    totals = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        totals[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return totals


def test_minimax_cuts_are_optimal():
    rng = random.Random(0)
    for _ in range(300):
        sizes = [rng.choice([1, 1, 2, 5, 9, 40]) for _ in range(rng.randint(1, 12))]
        n_shards = rng.randint(1, 6)
        cuts = minimax_cuts(
            [GroupRange(i, size, 1, 1) for i, size in enumerate(sizes)], n_shards
        )
        max_shard_size = max(
            end - start for start, end in zip(cuts, [*cuts[1:], sum(sizes)])
        )
        assert len(cuts) <= n_shards and max_shard_size == optimal_max_shard_size(
            sizes, n_shards
        )


@pytest.mark.parametrize("fan_out", [6, 1024])
def test_shards_are_optimal_contiguous_ranges_of_whole_groups(
    documents, monkeypatch, fan_out
):
    monkeypatch.setattr(sizing, "SMALLEST_TASK_BYTES", 1024)
    texts = {
        doc_id: make_unique_text(doc_id, doc_id * 37 % 50) for doc_id in range(200)
    }
    group_key = nullif(floor(col("doc_id") / 3), lit(0))
    rows = (
        shard_documents(documents(texts), 5, group_key, fan_out)
        .orderBy("doc_id")
        .collect()
    )
    group_sizes = [sum(row.size for row in rows[i : i + 3]) for i in range(0, 200, 3)]
    assert max(shard_totals(rows).values()) == optimal_max_shard_size(group_sizes, 5)
    assert rows == sorted(rows, key=lambda row: (row.shard, row.slot))
    assert all(row.shard == rows[row.doc_id // 3 * 3].shard for row in rows)


def test_oversized_group_is_not_split_and_extra_columns_are_preserved(documents):
    texts = make_corpus(
        *[make_unique_text(0, 500)] * 100,
        *(make_unique_text(seed, 50) for seed in range(1, 200)),
    )
    rows = shard_documents(
        documents(texts).withColumn("shard", lit("old")), 8
    ).collect()
    assert {row.doc_id: row.text for row in rows} == texts and len(rows) == len(texts)
    assert all(row.size == len((row.text or "").encode()) + 1 for row in rows)
    assert len({(row.text, row.shard) for row in rows}) == len(set(texts.values()))
    assert len(shard_totals(rows)) >= 7
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS[:-1])


def test_too_few_documents_leave_shards_empty(documents, no_documents):
    assert shard_documents(no_documents, 8).count() == 0
    assert shard_totals(shard_documents(documents({1: "a", 2: "b"}), 8).collect()) == {
        0: 2,
        1: 2,
    }


def test_job_produces_eight_balanced_shards(spark, medium_dir):
    rows = balanced_shards(spark, medium_dir).collect()
    source_rows = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    checksums = {row["doc_id"]: zlib.crc32(row["text"].encode()) for row in source_rows}
    assert {row.doc_id: row.text_crc32 for row in rows} == checksums
    totals = shard_totals(rows)
    assert (
        sorted(totals) == list(range(8))
        and max(totals.values()) < 1.03 * totals.total() / 8
    )
