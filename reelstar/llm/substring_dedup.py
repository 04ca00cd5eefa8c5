"""Exact substring deduplication across documents using suffix trees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    split,
    xxhash64,
)
from xxhash import xxh3_128_digest

from reelstar.llm.arrays import lengths_to_offsets, coverage_mask, find_true_runs
from reelstar.llm.batches import map_texts, to_utf8_bytes
from reelstar.llm.bloom import BloomFilter
from reelstar.llm.corpus import (
    ROW_BYTES,
    document_texts,
    shuffled,
    with_join_hint,
    total,
)
from reelstar.llm.shared_keys import find_shared_keys
from reelstar.llm.suffix_tree import (
    anchor_word_count,
    find_anchors,
    find_duplicate_ranges,
)
from reelstar.llm.words import WHITESPACE, WordBatch
from reelstar.operators.frames import union_all
from reelstar.operators.joins import lookup
from reelstar.operators.tasks import map_groups
from reelstar.session import stage, stage_and_count

WINDOW_WORDS = 50
TREE_SUFFIXES = 10_000
FIRST_PREFIX_WORDS = 5

_SUFFIX_SCHEMA = "digest binary, doc_id bigint, place bigint, length bigint, lead bigint, stretch string"

# Words `start` to `end` of a segment are duplicates even in `original`, the first document containing it.
_MATCH_SCHEMA = "digest binary, original bigint, start bigint, end bigint"

_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "spans array<struct<start: bigint, end: bigint>>, text string"
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_WORD_BYTE_MASK = bytes(chr(byte) not in WHITESPACE for byte in range(256))


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, tree_suffixes: int = TREE_SUFFIXES
) -> DataFrame:
    """Return each document's `n_words`, `n_removed`, removed `spans` and deduplicated `text`.

    A word is removed if it is part of `window` consecutive words that also occur in a document with
    a smaller id. Repeats within one document and texts shorter than a window are therefore kept.
    Spans are maximal, half-open ranges of zero-based word indices. Each is removed along with its
    trailing whitespace, and the rest of the text is unchanged.

    A suffix whose leading words occur in no other document cannot be under a deep node, so it is
    filtered out before any text is shuffled. Identical segments (the `stretch` column) are inserted
    into a tree only once. The remaining suffixes are partitioned into subtrees of about
    `tree_suffixes` leaves by prefix, using longer prefixes where needed.

    Rows with a null id are dropped and the rest are deduplicated by id. Null text is treated as
    empty, texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = document_texts(docs)
    suffixes = stage(_shared_suffixes(texts, window))
    distinct = suffixes.groupBy("digest", "length", "lead").agg(
        F.min("doc_id").alias("doc_id"), F.max("stretch").alias("stretch")
    )
    distinct, count = stage_and_count(distinct)

    occurrences = suffixes.select("digest", "doc_id", "place")
    originals = distinct.select("digest", col("doc_id").alias("original"), "length")
    duplicates = lookup(occurrences, originals, "digest").filter(
        col("doc_id") > col("original")
    )
    overlaps = lookup(
        occurrences,
        _search_suffix_trees(distinct, count, window, tree_suffixes),
        "digest",
    )
    overlaps = overlaps.filter(col("doc_id") == col("original"))
    offset = col("place")
    spans = duplicates.select(
        "doc_id", array(offset, offset + col("length")).alias("spans")
    ).union(
        overlaps.select("doc_id", array(offset + col("start"), offset + col("end")))
    )

    candidates, unmatched = _attach_entries(texts, spans)
    return map_texts(
        candidates.unionByName(unmatched, allowMissingColumns=True),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _attach_entries(
    texts: DataFrame, entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into candidates, joined to their concatenated `entries` arrays, and the rest.

    The entries grow with the corpus, so they are never broadcast. A Bloom filter of their document
    ids is broadcast instead, which lets the remaining documents skip the shuffle.
    """
    entries, count = stage_and_count(entries)
    _, array_col = entries.columns
    entries_by_doc = entries.groupBy("doc_id").agg(
        flatten(collect_list(array_col)).alias(array_col)
    )
    probed = BloomFilter(entries.select("doc_id"), count).probe(
        texts, col("doc_id"), "listed"
    )
    candidates = probed.filter("listed").join(
        shuffled(entries_by_doc, count * ROW_BYTES), "doc_id", "left"
    )
    return candidates.drop("listed"), probed.filter(~col("listed")).drop("listed")


def _shared_suffixes(texts: DataFrame, window: int) -> DataFrame:
    """Return the anchored suffixes that share their leading words with one in another document.

    When a batch has identical segments, only the first includes the text.
    """

    def extract_anchor_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        anchors = find_anchors(WordBatch(batch["text"]), window)
        return anchors.keys, batch["doc_id"].to_numpy()[anchors.texts]

    def extract_segments(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = WordBatch(batch["text"])
        anchors = find_anchors(words, window)
        is_shared = np.isin(anchors.keys, batch["keys"].flatten().to_numpy())
        text_indices, _, starts, ends, leads = (column[is_shared] for column in anchors)

        all_words = pa.ListArray.from_arrays([0, len(words.strings)], words.strings)
        (joined_text,) = to_utf8_bytes(pc.binary_join(all_words, " "))
        offsets = lengths_to_offsets(pc.binary_length(words.strings).to_numpy() + 1)
        digests, segments, seen = [], [], set()
        for start, end in zip(offsets[starts].tolist(), offsets[ends].tolist()):
            segment = joined_text[start : end - 1]
            digests.append(xxh3_128_digest(segment))
            segments.append(None if digests[-1] in seen else segment)
            seen.add(digests[-1])
        return pa.record_batch(
            {
                "digest": pa.array(digests, pa.binary()),
                "doc_id": batch["doc_id"].take(text_indices),
                "place": starts - words.bounds[text_indices],
                "length": ends - starts,
                "lead": leads,
                "stretch": pa.array(segments, pa.binary()).view(pa.string()),
            }
        )

    # Prose averages about three anchors per window and more than three bytes per word.
    estimated_anchors = total(texts, octet_length("text")) // window
    shared = find_shared_keys(texts, extract_anchor_keys, estimated_anchors).select(
        "owner", array("key")
    )
    candidates, _ = _attach_entries(texts, shared.toDF("doc_id", "keys"))
    return map_texts(candidates, extract_segments, _SUFFIX_SCHEMA)


def _search_suffix_trees(
    suffixes: DataFrame, count: int, window: int, capacity: int
) -> DataFrame:
    """Return `_MATCH_SCHEMA` rows for `count` distinct segments, each with its smallest `doc_id`."""

    def find_matches(leaves: pa.Table) -> pa.Table:
        segments = WordBatch(leaves["stretch"].combine_chunks())
        doc_ids = leaves["doc_id"].to_numpy()
        match_indices, starts, ends = find_duplicate_ranges(
            segments, leaves["lead"].to_numpy(), doc_ids, window
        )
        shifts = leaves["shift"].to_numpy()[match_indices]
        return pa.table(
            {
                "digest": leaves["digest"].take(match_indices),
                "original": doc_ids[match_indices],
                "start": starts + shifts,
                "end": ends + shifts,
            }
        )

    suffixes = suffixes.select(
        "digest", "doc_id", "lead", "stretch", lit(0).alias("shift")
    )
    matches, depth = [], 0
    while depth < window:
        if depth == anchor_word_count(window):
            suffixes, count = stage_and_count(_split_into_windows(suffixes, window))
        max_depth = (
            anchor_word_count(window) if depth < anchor_word_count(window) else window
        )
        depth = min(max(2 * depth, FIRST_PREFIX_WORDS), max_depth)
        prefix = F.slice(split("stretch", " "), col("lead").cast("int") + 1, depth)
        keyed = suffixes.withColumn("prefix", xxhash64(prefix))
        prefix_counts = keyed.groupBy("prefix").count()
        hot_prefixes, n_hot = stage_and_count(
            prefix_counts.filter(col("count") > capacity).drop("count")
        )
        hot_prefixes = with_join_hint(hot_prefixes, n_hot * ROW_BYTES)

        # Bucket small subtrees together so they are built as branches of one tree.
        tree_id = pmod("prefix", lit(count // capacity + 1))
        within_capacity = lookup(keyed, hot_prefixes, "prefix", "left_anti").withColumn(
            "tree", tree_id
        )
        matches.append(map_groups(within_capacity, "tree", find_matches, _MATCH_SCHEMA))
        if not n_hot:
            return union_all(matches)
        suffixes, count = stage_and_count(
            lookup(keyed, hot_prefixes, "prefix", "left_semi")
        )

    # A group that no prefix can split is a single node whose many leaves all have the same window.
    min_doc_ids = suffixes.groupBy("stretch").agg(F.min("doc_id").alias("oldest"))
    duplicates = lookup(suffixes, min_doc_ids, "stretch").filter(
        col("doc_id") > col("oldest")
    )
    return union_all(matches).union(
        duplicates.select("digest", "doc_id", "shift", col("shift") + window)
    )


def _split_into_windows(suffixes: DataFrame, window: int) -> DataFrame:
    """Explode segments into one suffix per window, so equal windows group at any prefix length."""
    words = suffixes.select("digest", "doc_id", split("stretch", " ").alias("words"))
    exploded = words.withColumn(
        "shift", explode(sequence(lit(0), size("words") - window))
    )
    segment = array_join(F.slice("words", col("shift") + 1, window), " ")
    return exploded.select(
        "digest",
        "doc_id",
        lit(0).cast("bigint").alias("lead"),
        segment.alias("stretch"),
        "shift",
    )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    n_words, n_removed, spans, texts = [], [], [], []
    for text, raw_spans in zip(to_utf8_bytes(batch["text"]), batch["spans"]):
        word_starts, _ = find_true_runs(
            np.frombuffer(text.translate(_WORD_BYTE_MASK), bool)
        )
        merged_spans = []
        if raw_spans.is_valid:
            starts, ends = raw_spans.values.to_numpy().reshape(-1, 2).T
            merged_spans = list(
                zip(*find_true_runs(coverage_mask(starts, ends, len(word_starts))))
            )
            offsets = [
                0,
                *np.append(word_starts, len(text))[np.ravel(merged_spans)],
                len(text),
            ]
            text = b"".join(
                text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
            )
        n_words.append(len(word_starts))
        n_removed.append(sum(end - start for start, end in merged_spans))
        spans.append(merged_spans)
        texts.append(text)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": n_words,
            "n_removed": pa.array(n_removed, pa.int64()),
            "spans": pa.array(spans, _SPANS_TYPE),
            "text": pa.array(texts, pa.binary()).view(pa.string()),
        }
    )
