"""Pack documents into fixed-length training sequences with balanced attention cost."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from reelstar.llm import tokenizing
from reelstar.llm.arrays import to_binary_array, lengths_to_offsets
from reelstar.llm.corpus import document_texts, total
from reelstar.operators.tasks import map_groups

SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, cost double, ids binary, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)

# Per-document memory overhead in a task, so that empty documents also count toward pool size.
_DOCUMENT_BYTES = 64

# (document index, token offset within the document, token count)
Piece = tuple[int, int, int]


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    pad_id: int = 0,
    linear_cost: float = 1.0,
    quadratic_cost: float = 1 / 4096,
    smallest_gap: int = 16,
    pool_bytes: int = tokenizing.BATCH_BYTES,
) -> DataFrame:
    """Return one row per packed sequence: `sequence_id`, `n_tokens`, `cost`, `ids` and `pieces`.

    `ids` holds `capacity` little-endian unsigned 32-bit integers, padded with `pad_id`. Every token
    of every document, including its `end_id`, belongs to exactly one piece; a null or empty text
    yields a one-token piece. Attention does not cross piece boundaries, so a piece of n tokens costs
    `linear_cost` * n + `quadratic_cost` * n * n.

    Documents are hash-partitioned by id into pools of about `pool_bytes`, and each pool is packed
    by `plan_sequences` in a single task. Ties are broken by the smaller `doc_id`, so the result is
    independent of input order and partitioning. Sequence ids are unique but not consecutive.

    Rows with a null id are dropped and the rest are deduplicated by id. Other columns are ignored.
    Empty input yields no sequences.
    """

    def compute_cost(length: int | np.ndarray) -> float | np.ndarray:
        return length * (linear_cost + quadratic_cost * length)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("doc_id")
        encoder = tokenizing.encoder_for(tokenizer_path)
        token_ids, doc_offsets = encoder.encode(pool["text"].combine_chunks(), end_id)
        doc_tokens = np.diff(doc_offsets)
        plan = plan_sequences(doc_tokens.tolist(), capacity, compute_cost, smallest_gap)

        piece_counts = np.array([len(pieces) for pieces in plan])
        rows = np.repeat(np.arange(len(plan)), piece_counts)
        piece_offsets = lengths_to_offsets(piece_counts)
        doc_idx, start, length = np.array(
            [piece for pieces in plan for piece in pieces]
        ).T
        token_offsets = lengths_to_offsets(length)
        offset = token_offsets[:-1] - token_offsets[piece_offsets[rows]]
        padded = np.full((len(plan), capacity), pad_id, tokenizing.ID_TYPE)
        for row, dst, src, count in zip(
            rows, offset, doc_offsets[doc_idx] + start, length
        ):
            padded[row, dst : dst + count] = token_ids[src : src + count]

        pieces = pa.StructArray.from_arrays(
            [
                pool["doc_id"].to_numpy()[doc_idx],
                start,
                length,
                doc_tokens[doc_idx],
                offset,
            ],
            ["doc_id", "start", "length", "doc_tokens", "offset"],
        )
        return pa.table(
            {
                "sequence_id": (pool["pool"][0].as_py() << 32) + np.arange(len(plan)),
                "n_tokens": np.diff(token_offsets[piece_offsets]),
                "cost": np.bincount(rows, compute_cost(length)),
                "ids": to_binary_array(
                    padded.ravel(), capacity * np.arange(len(plan) + 1)
                ),
                "pieces": pa.ListArray.from_arrays(
                    piece_offsets.astype(np.int32), pieces
                ),
            }
        )

    texts = document_texts(docs)
    n_pools = total(texts, octet_length("text") + _DOCUMENT_BYTES) // pool_bytes + 1
    pooled = texts.withColumn("pool", pmod(xxhash64("doc_id"), lit(n_pools)))
    return map_groups(pooled, "pool", pack_pool, SEQUENCE_SCHEMA)


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its slice of `ids`."""
    token_bytes = tokenizing.ID_TYPE.itemsize
    start_byte = (col("offset") * token_bytes + 1).cast("int")
    n_bytes = (col("length") * token_bytes).cast("int")
    pieces = sequences.select("sequence_id", inline("pieces"), "ids")
    return pieces.withColumn("ids", substring("ids", start_byte, n_bytes))


def plan_sequences(
    lengths: Sequence[int],
    capacity: int,
    cost_fn: Callable[[int], float],
    smallest_gap: int,
) -> list[list[Piece]]:
    """Bin-pack documents of the given lengths and return the pieces of each sequence.

    Long documents are first split into full sequences. The minimum number of sequences is then
    allocated for the remainders, which are assigned longest first to the lowest-cost sequence with
    enough space. A piece that fits nowhere is split to fill the largest gap, or starts a new
    sequence if that gap is smaller than `smallest_gap`.
    """
    full_seqs, pending = [], []
    for doc_idx, length in enumerate(lengths):
        remainder = length % capacity
        full_seqs += [
            [(doc_idx, start, capacity)]
            for start in range(0, length - remainder, capacity)
        ]
        if remainder:
            pending.append((-remainder, doc_idx, length - remainder))
    heapq.heapify(pending)

    packed_seqs = [
        [] for _ in range(ceil(sum(length % capacity for length in lengths) / capacity))
    ]
    # Sequences too full for the current piece move to a max-heap by gap until a shorter piece fits.
    cost_heap = [(0.0, seq_idx, capacity) for seq_idx in range(len(packed_seqs))]
    gap_heap = []
    while pending:
        neg_size, doc_idx, start = heapq.heappop(pending)
        length = -neg_size
        while gap_heap and -gap_heap[0][0] >= length:
            neg_size, seq_idx, seq_cost = heapq.heappop(gap_heap)
            heapq.heappush(cost_heap, (seq_cost, seq_idx, -neg_size))
        while cost_heap and cost_heap[0][2] < length:
            seq_cost, seq_idx, gap = heapq.heappop(cost_heap)
            heapq.heappush(gap_heap, (-gap, seq_idx, seq_cost))

        if cost_heap:
            seq_cost, seq_idx, gap = heapq.heappop(cost_heap)
        elif gap_heap and -gap_heap[0][0] >= smallest_gap:
            neg_size, seq_idx, seq_cost = heapq.heappop(gap_heap)
            gap = -neg_size
            heapq.heappush(pending, (gap - length, doc_idx, start + gap))
            length = gap
        else:
            seq_cost, seq_idx, gap = 0.0, len(packed_seqs), capacity
            packed_seqs.append([])
        packed_seqs[seq_idx].append((doc_idx, start, length))
        if gap > length:
            heapq.heappush(
                cost_heap, (seq_cost + cost_fn(length), seq_idx, gap - length)
            )
    return full_seqs + [pieces for pieces in packed_seqs if pieces]
