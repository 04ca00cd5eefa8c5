"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve their input columns, regardless of name. Input follows the
`reelstar.llm` conventions: rows with a null id are dropped, rows are deduplicated by id, null text
is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, ltrim, when

from reelstar.llm.corpus import (
    deduplicate_documents,
    read_table,
    unique_column_name,
    exclude_documents,
)
from reelstar.llm.decontamination import detect_contamination
from reelstar.llm.line_dedup import remove_lines, find_duplicate_lines
from reelstar.llm.phrase_index import PhraseIndex
from reelstar.llm.quality_rules import evaluate_quality
from reelstar.llm.queries import training_pieces, trusted_documents
from reelstar.llm.simhash import find_near_duplicates
from reelstar.llm.words import WHITESPACE
from reelstar.session import stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Documents marked clean in `labels` form the trusted reference corpus. If there are none, only
    the base rules apply.
    """
    quality_df = evaluate_quality(
        docs, trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    )
    return exclude_documents(
        deduplicate_documents(docs), quality_df.filter(~col("kept"))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop documents left with no words as a result.

    Documents that already had no words are unchanged. If `n_chars` is present, it is recomputed
    for modified documents.
    """
    removed_col = unique_column_name(docs, "removed")
    deduped = remove_lines(docs, find_duplicate_lines(docs), count_as=removed_col)
    is_unchanged = col(removed_col) == 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(is_unchanged, col("n_chars")).otherwise(length)
        deduped = deduped.withColumn("n_chars", n_chars)
    return deduped.filter(is_unchanged | (ltrim("text", lit(WHITESPACE)) != "")).drop(
        removed_col
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each SimHash component. Texts with no words share one component."""
    components = find_near_duplicates(docs, shingle_words=3, radius=2)
    duplicates = components.filter(col("doc_id") != col("component_id"))
    return exclude_documents(deduplicate_documents(docs), duplicates)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with no words are kept."""
    report = detect_contamination(
        PhraseIndex.build(docs), read_table(spark, sf_dir, "benchmark")
    )
    return exclude_documents(deduplicate_documents(docs), report.filter("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and position in a packed sequence.

    Null or empty text produces one chunk containing only the end-of-document token.
    """
    return training_pieces(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, staging each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
