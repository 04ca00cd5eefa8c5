"""Find the few hash keys that have multiple owners within a very large set of keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelstar.llm.arrays import to_binary_array, run_start_mask
from reelstar.llm.batches import split_text_batches, to_utf8_bytes
from reelstar.operators.sizing import shuffle_partitions
from reelstar.operators.tasks import Batches, map_batches, map_groups

# Number of entries a task buffers before flushing, and the target maximum per bucket.
ENTRIES_PER_BATCH = 500_000

# Buckets are hash partitioned, so the load is only balanced if each task gets several.
BUCKETS_PER_TASK = 8


def find_shared_keys(
    texts: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    n_expected: int,
) -> DataFrame:
    """Return the distinct (`key`, `owner`) pairs for keys with more than one owner.

    `extract_keys` returns 64-bit hashes and their owners for a batch of documents, roughly
    `n_expected` across all batches. Entries are shuffled as one packed value per key bucket rather
    than one row each. A key is sent to its bucket only once per flush, so hot keys do not cause
    skew.
    """
    n_buckets = max(
        n_expected // ENTRIES_PER_BATCH, BUCKETS_PER_TASK * shuffle_partitions(texts)
    )

    def pack_partition(batches: Batches) -> Batches:
        extracted = (extract_keys(batch) for batch in split_text_batches(batches))
        entries = (
            np.stack([k.view(np.int64), o.view(np.int64)], axis=1) for k, o in extracted
        )
        return (
            _pack_buckets(entry_batch, n_buckets)
            for entry_batch in _batch_entries(entries)
        )

    # Sort within partitions so that a retried task produces the same shuffle output.
    packed = map_batches(
        texts.sortWithinPartitions("doc_id"),
        pack_partition,
        "bucket long, entries binary",
    )
    return map_groups(
        packed, "bucket", _merge_buckets, "key bigint, owner bigint"
    ).distinct()


def _batch_entries(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk)
        if n_buffered >= ENTRIES_PER_BATCH:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def _deduplicate_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one entry per key, sorted by key, and all entries whose key has multiple owners."""
    entries = entries.take(np.argsort(entries[:, 0]), axis=0)
    is_new_key = run_start_mask(entries[:, 0])
    run_ids = np.cumsum(is_new_key)
    is_shared = np.zeros(len(entries) + 1, bool)
    is_shared[run_ids[run_start_mask(entries[:, 1]) & ~is_new_key]] = True
    return entries.compress(is_new_key, axis=0), entries.compress(
        is_shared[run_ids], axis=0
    )


def _pack_buckets(entries: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    unique, shared = _deduplicate_entries(entries)
    bucket_ids = ((unique[:, 0] >> 32) + 2**31) * n_buckets >> 32
    starts = np.flatnonzero(run_start_mask(bucket_ids))
    # Entries already known to share a key stay together, so any bucket will detect them.
    target_buckets = np.append(bucket_ids[starts], unique[:, 0].sum() % n_buckets)
    offsets = np.append(starts, [len(unique), len(unique) + len(shared)])
    packed = to_binary_array(np.concatenate([unique, shared]).ravel(), 2 * offsets)
    return pa.record_batch({"bucket": target_buckets, "entries": packed})


def _merge_buckets(parcels: pa.Table) -> pa.Table:
    payload = b"".join(to_utf8_bytes(parcels["entries"].combine_chunks()))
    _, shared = _deduplicate_entries(np.frombuffer(payload, np.int64).reshape(-1, 2))
    return pa.table({"key": shared[:, 0], "owner": shared[:, 1]})
