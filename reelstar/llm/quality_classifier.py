"""Score document quality with an ordinal regression model trained on rated documents."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from reelstar.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, run_start_mask
from reelstar.llm.batches import map_texts
from reelstar.llm.corpus import ROW_BYTES, document_texts, with_join_hint
from reelstar.llm.ordinal_regression import SparseFeatures, OrdinalModel, fit_ordinal
from reelstar.llm.words import WordBatch, hash_strings

FEATURE_BITS = 20
MAX_EXAMPLES = 10_000

_PUNCTUATION = pa.array([char.encode() for char in string.punctuation])


def fit_grader(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    max_examples: int = MAX_EXAMPLES,
    penalty: float = 0.01,
) -> OrdinalModel:
    """Fit a model to `ratings`, which has a `doc_id` and an integer `grade` in [0, `n_grades` - 1].

    Up to `max_examples` rated documents are sampled by id hash, and their features are collected to
    the driver. A document with multiple ratings gets its lowest grade. Ratings that are null, out
    of range or for unknown documents are ignored; if none remain, all grades are equally likely.
    """
    if n_grades < 2:
        raise ValueError("there must be at least two grades")
    texts = document_texts(docs)
    valid_ratings = ratings.filter(col("grade").between(0, n_grades - 1))
    labels = valid_ratings.groupBy("doc_id").agg(
        F.min("grade").cast("bigint").alias("grade")
    )
    matched_labels = labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    sample = matched_labels.orderBy(xxhash64("doc_id")).limit(max_examples)

    def featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        n_rows, rows, columns, values = extract_text_features(batch["text"])
        offsets = lengths_to_offsets(np.bincount(rows, minlength=n_rows)).astype(
            np.int32
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "grade": batch["grade"],
                "columns": pa.ListArray.from_arrays(offsets, columns.astype(np.int32)),
                "values": pa.ListArray.from_arrays(offsets, values),
            }
        )

    examples = texts.join(with_join_hint(sample, max_examples * ROW_BYTES), "doc_id")
    schema = "doc_id bigint, grade bigint, columns array<int>, values array<float>"
    table = map_texts(examples, featurize_batch, schema).toArrow().sort_by("doc_id")
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    rows = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["columns"]).to_numpy()
    )
    features = SparseFeatures(len(table), rows, columns, values)
    return fit_ordinal(
        features, table["grade"].to_numpy(), n_grades, 1 << FEATURE_BITS, penalty
    )


def grade_documents(
    docs: DataFrame, model: OrdinalModel, least_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return `expected_grade`, `tail_probability` and a `kept` flag for each `doc_id`.

    The tail probability is P(grade >= `least_grade`), and a document is kept if that is at least
    `min_probability`. A text without words gets grade 0 with probability 1. Identical texts get
    identical scores.

    Rows with a null id are dropped and the rest are deduplicated by id. Null text is treated as
    empty, texts are not truncated, and other columns are ignored. Empty input yields no rows.
    """
    if not 1 <= least_grade <= len(model.thresholds):
        raise ValueError(f"least_grade must be from 1 to {len(model.thresholds)}")

    def grade_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = extract_text_features(batch["text"])
        has_words = np.bincount(features.rows, minlength=features.n_rows) > 0
        tail_probs = model.tail_probabilities(features) * has_words[:, None]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "expected_grade": tail_probs.sum(axis=1),
                "tail_probability": tail_probs[:, least_grade - 1],
            }
        )

    schema = "doc_id bigint, expected_grade double, tail_probability double"
    graded = map_texts(document_texts(docs), grade_batch, schema)
    return graded.withColumn("kept", col("tail_probability") >= min_probability)


def extract_text_features(texts: pa.Array) -> SparseFeatures:
    """Return hashed features per text, each valued at sqrt(feature count / word count).

    Each word contributes two features: its lowercase form without surrounding punctuation, and its
    shape. The shape encodes its trailing punctuation mark, whether it is uppercase, and whether it
    repeats the previous word.
    """
    words = WordBatch(texts)
    doc_indices, _ = words.windows(1)
    term_hashes = hash_strings(
        pc.ascii_lower(pc.ascii_trim(words.vocabulary, string.punctuation))
    )

    last_bytes = pc.binary_slice(words.vocabulary.cast(pa.binary()), -1)
    punct_ids = (
        pc.index_in(last_bytes, _PUNCTUATION).fill_null(len(_PUNCTUATION)).to_numpy()
    )
    is_upper = pc.ascii_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
    is_repeat = ~run_start_mask(words.ids) & ~run_start_mask(doc_indices)
    shape_hashes = ((4 * punct_ids + 2 * is_upper)[words.ids] + is_repeat).astype(
        np.uint64
    ) * GOLDEN_RATIO_64

    columns = np.stack([term_hashes[words.ids], shape_hashes]) >> np.uint64(
        64 - FEATURE_BITS
    )
    flat_indices, counts = np.unique(
        doc_indices << FEATURE_BITS | columns.view(np.int64), return_counts=True
    )
    rows = flat_indices >> FEATURE_BITS
    values = np.sqrt(counts / words.counts[rows]).astype(np.float32)
    return SparseFeatures(
        len(texts), rows, flat_indices & ((1 << FEATURE_BITS) - 1), values
    )
