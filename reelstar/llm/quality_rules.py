"""Quality filtering by count-based heuristics and a trusted-vs-corpus n-gram likelihood ratio.

The likelihood ratio is the importance weight of Xie, Santurkar, Ma and Liang (2023), per n-gram.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelstar.llm.arrays import lengths_to_offsets, coverage_mask, factorize_rows
from reelstar.llm.batches import map_texts, split_text_batches, to_utf8_bytes
from reelstar.llm.corpus import document_texts
from reelstar.llm.words import WHITESPACE, WordBatch
from reelstar.operators.tasks import Batches, map_batches

# Base rules: a text fails if it has too few words, or too many of them are in repeated windows.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Characters counted as symbols.
SYMBOLS = b"#*$%&|<>"

MAX_NGRAM_SIZE = 2
BUCKETS = 1 << 17

# Additive smoothing pseudocount for each bucket of the trusted multinomial.
SMOOTHING = 5.0

# Whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = WHITESPACE.encode() + bytes(range(0x80, 0xC0))

_METRICS_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, log_ratio double"
)


def evaluate_quality(
    docs: DataFrame,
    trusted_docs: DataFrame,
    threshold: float = -0.15,
    n_buckets: int = BUCKETS,
) -> DataFrame:
    """Return each document's count metrics, `log_ratio`, and `base_failed` and `kept` flags.

    The metrics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words in five-word windows that occur more than
    once in the text). A text fails the base rules if it has fewer than ten words, which includes
    empty texts, or if more than 20% of its words are repeated.

    `log_ratio` is the mean log-likelihood ratio of the text's unigrams and bigrams under
    `trusted_docs` versus `docs`. It is 0 for a text with no words, and for all texts if
    `trusted_docs` has no words. A document is kept if it passes the base rules and its ratio is at
    least `threshold`. There is no random sampling, so identical texts get identical results.

    Rows with a null id are dropped and the rest are deduplicated by id. Null text is treated as
    empty, texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = document_texts(docs)
    ratios = log_ratios(
        _counts(document_texts(trusted_docs), n_buckets), _counts(texts, n_buckets)
    )

    def compute_metrics(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = WordBatch(batch["text"])
        encoded = to_utf8_bytes(batch["text"])
        doc_indices, bucket_ids = _hashed_ngrams(words, n_buckets)
        sums = np.bincount(doc_indices, ratios[bucket_ids], len(encoded))
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "word_chars": [
                    len(text.translate(None, _NON_WORD_BYTES)) for text in encoded
                ],
                "n_symbols": [
                    len(text) - len(text.translate(None, SYMBOLS)) for text in encoded
                ],
                "n_dup_lines": [_count_duplicate_lines(text) for text in encoded],
                "n_repeat_words": _count_repeated_words(words),
                "log_ratio": sums
                / np.maximum(np.bincount(doc_indices, minlength=len(encoded)), 1),
            }
        )

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    failed = (n_words < MIN_WORDS) | is_repetitive
    kept = ~failed & (col("log_ratio") >= threshold)
    return map_texts(texts, compute_metrics, _METRICS_SCHEMA).withColumns(
        {"base_failed": failed, "kept": kept}
    )


def log_ratios(trusted_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return each bucket's log-likelihood ratio under the trusted versus the raw corpus counts.

    Both multinomials reserve the same fraction of probability mass for smoothing, so low-count
    buckets score near 0 regardless of the difference in corpus size.
    """
    if not trusted_counts.any() or not raw_counts.any():
        return np.zeros(len(raw_counts))
    return np.log(
        (trusted_counts + SMOOTHING)
        / (raw_counts * (trusted_counts.sum() / raw_counts.sum()) + SMOOTHING)
    )


def _hashed_ngrams(words: WordBatch, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    doc_indices, hashes = words.ngrams(MAX_NGRAM_SIZE)
    return doc_indices, (hashes >> np.uint64(32)).view(np.int64) * n_buckets >> 32


def _counts(texts: DataFrame, n_buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket across all texts, pre-aggregating within each task."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(n_buckets, np.int64)
        for batch in split_text_batches(batches):
            _, bucket_ids = _hashed_ngrams(WordBatch(batch["text"]), n_buckets)
            counts += np.bincount(bucket_ids, minlength=n_buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    sums = (
        map_batches(texts, count_partition, "bucket bigint, n bigint")
        .groupBy("bucket")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(n_buckets, np.int64)
    counts[sums[0].to_numpy()] = sums[1].to_numpy()
    return counts


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    doc_indices, starts = words.windows(REPEAT_WINDOW)
    columns = [words.ids[offset:][starts] for offset in range(REPEAT_WINDOW)]
    window_ids = factorize_rows(
        np.stack([doc_indices.astype(np.int32), *columns], axis=1)
    )
    repeat_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_repeated = coverage_mask(
        repeat_starts, repeat_starts + REPEAT_WINDOW, len(words.ids)
    )
    return np.diff(lengths_to_offsets(is_repeated)[words.bounds])
