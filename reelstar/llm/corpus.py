"""Corpus reading and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    to_json,
)

from reelstar.operators.sizing import shuffle_partitions
from reelstar.session import apply_session_defaults, stage_and_count
from reelstar.sources.tables import table_path

# Size limits for a broadcast join side and for the input to a single task's hash table.
BROADCAST_BYTES = 32 * 1024**2
HASH_TABLE_BYTES = 64 * 1024**2

# Estimated hash table footprint of a row with a few numeric columns.
ROW_BYTES = 32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from `data_dir`."""
    return apply_session_defaults(spark).read.parquet(table_path(data_dir, name))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one full row per non-null `doc_id`.

    Only the ids are read and shuffled unless duplicates are found.
    """
    apply_session_defaults(docs.sparkSession)
    valid_docs = docs.filter(isnotnull("doc_id"))
    if not valid_docs.groupBy("doc_id").count().filter(col("count") > 1).count():
        return valid_docs
    sort_keys = col("text").cast("string").asc_nulls_last(), to_json(struct("*"))
    rank_col = unique_column_name(docs, "rank")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(*sort_keys))
    return (
        valid_docs.withColumn(rank_col, row_number)
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def document_texts(docs: DataFrame) -> DataFrame:
    """Return deduplicated documents with only `doc_id` and a non-null `text`."""
    return select_id_and_text(deduplicate_documents(docs.select("doc_id", "text")))


def total(df: DataFrame, amount: Column) -> int:
    return int(df.agg(F.sum(amount)).first()[0] or 0)


def partition_offsets(df: DataFrame, partition_id: Column, amount: Column) -> list[int]:
    """Return the exclusive prefix sum of `amount` by file or partition index."""
    sums = dict(df.groupBy(partition_id).agg(F.sum(amount)).collect())
    return list(
        accumulate((sums.get(i, 0) for i in range(max(sums, default=0))), initial=0)
    )


def with_join_hint(df: DataFrame, n_bytes: int) -> DataFrame:
    """Hint the cheapest join strategy that is safe for a join side of `n_bytes`."""
    return broadcast(df) if n_bytes <= BROADCAST_BYTES else shuffled(df, n_bytes)


def shuffled(df: DataFrame, n_bytes: int) -> DataFrame:
    """Hint a shuffle hash join if the per-task hash table fits, otherwise a sort-merge join."""
    fits_in_memory = n_bytes <= HASH_TABLE_BYTES * shuffle_partitions(df)
    return df.hint("shuffle_hash" if fits_in_memory else "merge")


def join_by_id(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join on `doc_id`, preserving the column order of `docs`."""
    join_key = unique_column_name(docs, "other_id")
    condition = col("doc_id") == col(join_key)
    return docs.join(other.withColumnRenamed("doc_id", join_key), condition, how).drop(
        join_key
    )


def keep_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in `ids`."""
    return join_by_id(docs, _stage_ids_for_join(ids), "left_semi")


def exclude_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is not in `ids`."""
    return join_by_id(docs, _stage_ids_for_join(ids), "left_anti")


def _stage_ids_for_join(ids: DataFrame) -> DataFrame:
    staged_ids, count = stage_and_count(ids.select("doc_id"))
    return with_join_hint(staged_ids, count * ROW_BYTES)
