"""Jobs that each run one operator over a corpus directory and return row-level results.

The directory contains `documents` (doc_id, text) and, for jobs that need them, `benchmark`
(item_id, text), `labels` (doc_id, quality, toxic) and `pages` (page_id, url), each stored as
`<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
    when,
)

from reelstar.llm.corpus import keep_documents, read_table, text_or_empty
from reelstar.llm.decontamination import detect_contamination
from reelstar.llm.line_dedup import remove_lines, find_duplicate_lines
from reelstar.llm.packing import pack_sequences, explode_sequence_pieces
from reelstar.llm.phrase_index import PhraseIndex
from reelstar.llm.quality_classifier import fit_grader, grade_documents
from reelstar.llm.quality_rules import evaluate_quality
from reelstar.llm.sharding import shard_documents
from reelstar.llm.simhash import find_near_duplicates
from reelstar.llm.substring_dedup import remove_duplicate_substrings
from reelstar.llm.token_files import read_token_files, write_token_files
from reelstar.llm.tokenizing import resolve_tokenizer_path
from reelstar.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, evaluate_urls
from reelstar.operators.frames import literal_rows
from reelstar.session import new_scratch_path

# Tokenizer vocabulary and end-of-document token id for token files and for packed sequences.
FILE_VOCABULARY = "word_bpe_49k.json"
FILE_END_ID = 1
SEQUENCE_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_END_ID = 0

# Hosts and paths that are always allowed or always blocked.
SITE_RULES = (
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
)

# Grades derived from a document's `quality` and `toxic` labels, from worst to best.
GRADES = JUNK, TOXIC_PROSE, CLEAN_PROSE = range(3)


def graded_labels(labels: DataFrame) -> DataFrame:
    """Return each labelled `doc_id` with its `grade`. Prose is clean unless marked toxic."""
    prose_grade = when(col("toxic") == 1, TOXIC_PROSE).otherwise(CLEAN_PROSE)
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, prose_grade)
    return labels.select("doc_id", grade.alias("grade"))


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents whose labels all grade them as clean prose."""
    min_grades = (
        graded_labels(labels).groupBy("doc_id").agg(F.min("grade").alias("grade"))
    )
    return keep_documents(docs, min_grades.filter(col("grade") == CLEAN_PROSE))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by 10-grams shared with benchmark items.

    `items_sha256` is the hash of the matching item ids, sorted as strings and joined by commas.
    """
    index = PhraseIndex.build(read_table(spark, data_dir, "documents"))
    report = detect_contamination(index, read_table(spark, data_dir, "benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token files, then read them back as a per-document index."""
    out_dir = out_dir or new_scratch_path(spark, "tokens")
    vocab_path = resolve_tokenizer_path(FILE_VOCABULARY, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), out_dir, vocab_path, FILE_END_ID
    )
    tokenized_docs = read_token_files(spark, out_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document from junk to clean prose, and keep those that are probably clean."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_grader(
        docs, graded_labels(read_table(spark, data_dir, "labels")), len(GRADES)
    )
    return grade_documents(docs, model, least_grade=CLEAN_PROSE)


def url_verdicts(
    spark: SparkSession, data_dir: str, blocklist: str | None = None
) -> DataFrame:
    """Allow or block each page using the site rules and an optional blocklist, one URL per line."""
    blocked_urls = spark.read.text(blocklist).toDF("url") if blocklist else None
    return page_verdicts(read_table(spark, data_dir, "pages"), blocked_urls)


def page_verdicts(pages: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Return each `page_id` with its `host`, `path`, `rule` and `verdict` under the site rules."""
    rules = literal_rows(pages.sparkSession, SITE_RULES, RULE_SCHEMA)
    return evaluate_urls(pages.select("page_id", "url"), rules, blocklist).drop("url")


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards of similar byte size, keeping identical texts in the same shard.

    `grown_shard` is always null because adding a shard would recompute all shard boundaries.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shard_documents(docs, shards).select(
        "doc_id",
        "size",
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document by its count metrics and similarity to documents labelled clean."""
    docs = read_table(spark, data_dir, "documents")
    scored = evaluate_quality(
        docs, trusted_documents(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select(
        *(name for name in scored.columns if name != "log_ratio"), "log_ratio"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_lines(docs, find_duplicate_lines(docs), count_as="n_removed")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by 50-word passages from an earlier document.

    `kept_sha256` is the hash of the remaining words, joined by single spaces.
    """
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 1,024-token sequences and return the position of each document piece."""
    return training_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` into 1,024-token sequences and return each piece with its `ids` and checksum."""
    vocab_path = resolve_tokenizer_path(SEQUENCE_VOCABULARY, tokenizer_dir)
    pieces = explode_sequence_pieces(pack_sequences(docs, vocab_path, SEQUENCE_END_ID))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate component."""
    components = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )
