"""Remove exact and near-duplicate lines across a corpus."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    ltrim,
    octet_length,
    pmod,
    posexplode,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from reelstar.llm.batches import to_utf8_bytes
from reelstar.llm.bloom import BloomFilter
from reelstar.llm.corpus import (
    ROW_BYTES,
    deduplicate_documents,
    document_texts,
    join_by_id,
    with_join_hint,
    total,
    unique_column_name,
)
from reelstar.llm.minhash import LineSimilarity
from reelstar.llm.shared_keys import find_shared_keys
from reelstar.llm.union_find import (
    EDGE_SCHEMA,
    find_components,
    edges_to_batch,
    spanning_edges,
)
from reelstar.llm.words import WHITESPACE
from reelstar.operators.joins import lookup
from reelstar.operators.tasks import Batches, map_batches
from reelstar.session import stage, stage_and_count

TILE_LINES = 512

# Seed of Spark's `xxhash64`, so that Python and Spark hash a line to the same id.
_SPARK_SEED = 42


def find_duplicate_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    tile_lines: int = TILE_LINES,
) -> DataFrame:
    """Return `doc_id`, `line_no`, `kept_doc_id` and `kept_line_no` for each line to remove.

    Lines are linked if they are identical, or if they share a MinHash band and meet the similarity
    threshold. Each connected component keeps the line with the smallest (`doc_id`, `line_no`), so
    duplicates within a document are also removed. Blank lines are always kept, and lines shorter
    than a shingle are linked only to exact duplicates.

    Exact duplicates are collapsed before comparison. Lines in an LSH bucket are first compared only
    with its leader (its most frequent line), which resolves even a very large near-duplicate cluster
    in linear time. Only lines outside the leader's component are then compared with the rest, in
    tiles of about `tile_lines` lines.

    Rows with a null id are dropped and the rest are deduplicated by id. Null text is treated as
    empty, texts are not truncated, and other columns are ignored. Empty input yields no rows.
    """
    texts = document_texts(docs)
    buckets, n_candidates = stage_and_count(_candidate_buckets(texts, similarity))
    occurrences = stage(
        _line_occurrences(texts, BloomFilter(buckets.select("node"), n_candidates))
    )
    unique_lines = occurrences.filter(isnotnull("line")).groupBy("node")
    unique_lines = stage(
        unique_lines.agg(F.min("line").alias("line"), F.count("*").alias("copies"))
    )

    line_counts = buckets.join(unique_lines.select("node", "copies"), "node")
    leader = F.max(struct("copies", "node"))["node"].alias("leader")
    leaders = line_counts.groupBy("bucket").agg(leader, F.count("*").alias("size"))
    members = stage(lookup(buckets, leaders, "bucket"))
    components = find_components(_link_to_leaders(members, unique_lines, similarity))
    extra_edges = _link_unmatched_lines(
        members, components, unique_lines, similarity, tile_lines
    )
    components = find_components(
        extra_edges.union(components.select("component", "node"))
    )

    components = components.join(
        unique_lines.select("node", _secondary_hash().alias("check")), "node"
    )
    labelled = lookup(
        occurrences.drop("line"), components, ["node", "check"], "left"
    ).select(
        "doc_id",
        "line_no",
        coalesce("component", "node").alias("node"),
        when(isnull("component"), col("check")).otherwise(0).alias("check"),
    )
    return _duplicate_occurrences(stage(labelled), ["node", "check"])


def remove_lines(
    docs: DataFrame, lines: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Remove `lines`, identified by `doc_id` and `line_no`, from `docs`, preserving all columns.

    A text with no lines to remove is unchanged, even if null. Removing every line leaves an empty
    string. If set, `count_as` names an output column for the number of lines removed.
    """
    staged_lines, count = stage_and_count(lines.select("doc_id", "line_no"))
    removed_col = unique_column_name(docs, "gone")
    removals = staged_lines.groupBy("doc_id").agg(
        collect_set("line_no").alias(removed_col)
    )
    joined = join_by_id(
        deduplicate_documents(docs), with_join_hint(removals, count * ROW_BYTES), "left"
    )

    def join_kept_lines(text_lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(text_lines) - 1), removed_col)
        return array_join(transform(kept_indices, lambda i: get(text_lines, i)), "\n")

    # Wrap the lines in a one-element array so the text is split once rather than once per line.
    cleaned = transform(array(split("text", "\n")), join_kept_lines)[0]
    result = joined.withColumn(
        "text", when(isnull(removed_col), col("text")).otherwise(cleaned)
    )
    if count_as:
        result = result.withColumn(
            count_as, coalesce(array_size(removed_col), lit(0)).cast("long")
        )
    return result.drop(removed_col)


def _candidate_buckets(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each LSH `bucket` with multiple distinct lines, one row per line hash (`node`)."""

    def compute_band_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        nodes, lines = [], []
        for raw in dict.fromkeys(b"\n".join(to_utf8_bytes(batch["text"])).split(b"\n")):
            line = raw.decode(errors="replace")
            if len(line) >= similarity.shingle_chars and not raw.isspace():
                nodes.append(xxh64_intdigest(raw, _SPARK_SEED))
                lines.append(line)
        band_nodes = np.tile(np.array(nodes, np.uint64), similarity.bands)
        return similarity.band_keys(lines).ravel(), band_nodes

    n_newlines = octet_length("text") - octet_length(replace("text", lit("\n")))
    expected_keys = total(texts, n_newlines + 1) * similarity.bands
    return find_shared_keys(texts, compute_band_keys, expected_keys).toDF(
        "bucket", "node"
    )


def _secondary_hash() -> Column:
    # A second hash makes collisions negligible, even across a trillion distinct lines.
    return xxhash64(lit(1), "line")


def _line_occurrences(texts: DataFrame, candidates: BloomFilter) -> DataFrame:
    """Return the position and hashes of each non-blank line, with text only for `candidates`."""
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    hashed = lines.filter(ltrim("line", lit(WHITESPACE)) != "").withColumns(
        {"node": xxhash64("line"), "check": _secondary_hash()}
    )
    probed = candidates.probe(hashed, col("node"), "needed")
    return probed.withColumn("line", when(col("needed"), col("line"))).drop("needed")


def _decode_lines(lines: pa.Array) -> list[str]:
    return [line.decode(errors="replace") for line in to_utf8_bytes(lines)]


def _link_to_leaders(
    members: DataFrame, unique_lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    lines = unique_lines.select("node", "line")
    pairs = (
        members.filter(col("node") != col("leader")).select("leader", "node").distinct()
    )
    pairs = lookup(
        pairs.join(lines, "node"), lines.toDF("leader", "leading_line"), "leader"
    )

    def verify_pairs(batches: Batches) -> Batches:
        get_shingles = lru_cache(maxsize=4)(similarity.shingles)
        for batch in batches:
            line_pairs = zip(
                _decode_lines(batch["leading_line"]), _decode_lines(batch["line"])
            )
            is_similar = [
                similarity.alike(get_shingles(a), get_shingles(b))
                for a, b in line_pairs
            ]
            edges = pa.record_batch({"a": batch["leader"], "b": batch["node"]})
            yield edges.filter(pa.array(is_similar, pa.bool_()))

    return map_batches(pairs, verify_pairs, EDGE_SCHEMA)


def _link_unmatched_lines(
    members: DataFrame,
    components: DataFrame,
    unique_lines: DataFrame,
    similarity: LineSimilarity,
    tile_lines: int,
) -> DataFrame:
    """Return edges between components for lines outside their bucket leader's component."""
    # Skip buckets of two: their only pair was already checked in the leader comparison.
    labelled = members.filter(col("size") > 2).join(components, "node", "left")
    labelled = lookup(labelled, components.toDF("leader", "main"), "leader", "left")
    component = coalesce("component", "node")
    is_unmatched = (component != coalesce("main", "leader")).alias("outside")
    labelled = stage(
        labelled.select("bucket", "node", component.alias("component"), is_unmatched)
    )

    # Unmatched lines use tile ids from 0 up; the leader's component uses ids from -1 down.
    tile_counts = labelled.groupBy("bucket").agg(
        ceil(count_if("outside") / tile_lines).alias("outer"),
        ceil(count_if(~col("outside")) / tile_lines).alias("inner"),
    )
    unresolved = lookup(labelled, tile_counts.filter(col("outer") > 0), "bucket")
    tile = when(col("outside"), pmod("node", "outer")).otherwise(
        -1 - pmod("node", "inner")
    )
    min_tile = when(col("outside"), -col("inner")).otherwise(0)
    tiled = unresolved.join(unique_lines.select("node", "line"), "node").withColumn(
        "tile", tile
    )
    tiled = tiled.withColumn("other", explode(sequence(min_tile, col("outer") - 1)))
    tile_pairs = tiled.groupBy(
        "bucket", least("tile", "other"), greatest("tile", "other")
    )
    tile_pairs = tile_pairs.agg(
        collect_list(struct("tile", "component", "line")).alias("lines")
    )

    def verify_tile_pairs(batches: Batches) -> Batches:
        for batch in batches:
            edges = []
            for tile_pair in batch["lines"]:
                tiles, nodes, lines = tile_pair.values.flatten()
                tiles, nodes = tiles.to_numpy(), nodes.to_numpy()
                left, right = (
                    np.flatnonzero(tiles == tile_id)
                    for tile_id in (tiles.min(), tiles.max())
                )
                rows, columns = np.nonzero(
                    similarity.alike_matrix(_decode_lines(lines), left, right)
                )
                edges.append(spanning_edges(nodes[left[rows]], nodes[right[columns]]))
            yield edges_to_batch(edges)

    return map_batches(tile_pairs.select("lines"), verify_tile_pairs, EDGE_SCHEMA)


def _duplicate_occurrences(occurrences: DataFrame, key_cols: list[str]) -> DataFrame:
    position = struct("doc_id", "line_no")
    canonical = occurrences.groupBy(key_cols).agg(
        F.min(position).alias("kept"), F.count("*").alias("copies")
    )
    duplicates = lookup(
        occurrences, canonical.filter(col("copies") > 1), key_cols
    ).filter(position != col("kept"))
    return duplicates.select(
        "doc_id",
        "line_no",
        col("kept.doc_id").alias("kept_doc_id"),
        col("kept.line_no").alias("kept_line_no"),
    )
