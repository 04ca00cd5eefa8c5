"""SimHash near-duplicate detection with an exact Hamming distance search over fingerprints."""

from __future__ import annotations

from itertools import repeat
from math import comb, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh64_intdigest

from reelstar.llm.batches import map_texts, to_utf8_bytes
from reelstar.llm.corpus import ROW_BYTES, document_texts, with_join_hint
from reelstar.llm.union_find import (
    EDGE_SCHEMA,
    find_components,
    edges_to_batch,
    spanning_edges,
)
from reelstar.operators.joins import lookup
from reelstar.operators.tasks import Batches, map_batches
from reelstar.session import stage, stage_and_count

HASH_SEED = 42
TILE_SIZE = 1024

# Maximum number of segments per fingerprint, and of cells that one tile is replicated to.
MAX_SEGMENTS = 16
MAX_NEIGHBOURS = 300

# Mask that makes each byte a counter of set bits for one bit position, with a maximum of 255.
_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in over half of the shingle hashes.

    ASCII letters are lowercased. A text with fewer than `shingle_words` words is a single shingle,
    and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    if not len(hashes):
        return 0
    bits = (hashes >> np.arange(8, dtype=np.uint64)[:, None]) & _LOWEST_BIT_OF_EACH_BYTE
    sums = np.add.reduceat(bits, np.arange(0, len(hashes), 255), axis=1).astype("<u8")
    bit_counts = sums.view(np.uint8).reshape(8, -1, 8).sum(axis=1).T
    majority = np.packbits(2 * bit_counts > len(hashes), bitorder="little")
    return int.from_bytes(majority.tobytes(), "little", signed=True)


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each `doc_id` with its 64-bit `fingerprint`."""

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = [
            compute_fingerprint(text, shingle_words)
            for text in to_utf8_bytes(batch["text"])
        ]
        return pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": values})

    return map_texts(
        document_texts(docs), fingerprint_batch, "doc_id bigint, fingerprint bigint"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each `doc_id` with its `fingerprint` and near-duplicate `component_id`.

    Documents are connected if their fingerprints are within Hamming distance `radius`, and
    `component_id` is the smallest id in the connected component. Documents with no words have
    fingerprint 0 and are matched like any others. Fingerprints are deduplicated before comparison.

    Rows with a null id are dropped and the rest are deduplicated by id. Null text is treated as
    empty, texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprints = stage(fingerprint_documents(docs, shingle_words))
    nodes, n_nodes = stage_and_count(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = find_components(find_hamming_edges(nodes, n_nodes, radius, tile_size))
    component_ids = nodes.join(components, "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    return lookup(fingerprints, component_ids, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def find_hamming_edges(
    nodes: DataFrame, n_nodes: int, radius: int, tile_size: int
) -> DataFrame:
    """Return edges with the same connectivity as all pairs within Hamming distance `radius`.

    `nodes` has `n_nodes` rows of `node` and `fingerprint`. Flipping a bit changes the popcount of
    one fingerprint segment by one. Fingerprints are therefore grouped into cells by their segment
    popcounts, cells are split into tiles, and tile pairs whose popcounts differ by more than
    `radius` in total are pruned. Larger inputs use more segments to keep the work per tile stable.
    """
    widths = _segment_widths(n_nodes, radius, tile_size)
    with_cells = nodes.withColumn("cell", _cell_id(col("fingerprint"), widths))
    tile_counts = with_cells.groupBy("cell").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    large_cells, n_large = stage_and_count(tile_counts.filter(col("tiles") > 1))
    with_cells = lookup(
        with_cells, with_join_hint(large_cells, n_large * ROW_BYTES), "cell", "left"
    )
    tile = pmod(xxhash64("fingerprint"), coalesce("tiles", lit(1))).alias("tile")
    members = flatten(collect_list(array("node", "fingerprint"))).alias("members")
    tiles = stage(with_cells.groupBy("cell", tile).agg(members))

    probes = tiles.withColumn("step", explode(lit(_steps(widths, radius))))
    probes = probes.withColumn("cell", col("cell") + col("step"))
    pairs = lookup(probes, tiles.toDF("cell", "other_tile", "others"), "cell")
    pairs = pairs.filter((col("step") > 0) | (col("tile") <= col("other_tile")))

    def compare_tiles(batches: Batches) -> Batches:
        for batch in batches:
            edges = []
            for left, right in zip(*map(_unpack_tiles, batch.columns)):
                within_radius = (
                    np.bitwise_count(left[:, 1:] ^ right[:, 1].copy()) <= radius
                )
                if within_radius.any():
                    rows, columns = np.nonzero(within_radius)
                    endpoints = left[rows, 0].view(np.int64), right[columns, 0].view(
                        np.int64
                    )
                    edges.append(spanning_edges(*endpoints))
            yield edges_to_batch(edges)

    return map_batches(pairs.select("members", "others"), compare_tiles, EDGE_SCHEMA)


def _unpack_tiles(column: pa.ListArray) -> list[np.ndarray]:
    members = column.flatten().to_numpy().view(np.uint64).reshape(-1, 2)
    return np.split(members, np.cumsum(column.value_lengths().to_numpy() // 2)[:-1])


def _segment_widths(n_nodes: int, radius: int, tile_size: int) -> list[int]:
    """Choose the fewest segments that fit the largest cell of random fingerprints in one tile."""
    widths = [64]
    for n_segments in range(2, MAX_SEGMENTS + 1):
        next_widths = [(64 + i) // n_segments for i in range(n_segments)]
        max_cell_size = n_nodes * prod(
            comb(width, width // 2) / 2**width for width in widths
        )
        if (
            max_cell_size <= tile_size
            or len(_steps(next_widths, radius)) > MAX_NEIGHBOURS
        ):
            break
        widths = next_widths
    return widths


def _place_values(widths: list[int]) -> list[int]:
    return [prod(width + 1 for width in widths[:i]) for i in range(len(widths))]


def _cell_id(fingerprint: Column, widths: list[int]) -> Column:
    """Encode the segment popcounts as the digits of a mixed-radix cell id."""
    if len(widths) == 1:
        return bit_count(fingerprint).cast("bigint")
    segments = (
        shiftrightunsigned(fingerprint, sum(widths[:i])).bitwiseAND(2**width - 1)
        for i, width in enumerate(widths)
    )
    digits = (bit_count(segment).cast("bigint") for segment in segments)
    return sum(digit * value for digit, value in zip(digits, _place_values(widths)))


def _steps(widths: list[int], radius: int) -> list[int]:
    """Return the non-negative cell id offsets reachable by flipping up to `radius` bits."""
    deltas = [sign * value for value in _place_values(widths) for sign in (1, -1)]
    offsets = {0}
    for _ in range(radius):
        offsets |= {offset + delta for offset in offsets for delta in deltas}
    return sorted(offset for offset in offsets if offset >= 0)
