"""File layout, clustering and data skipping."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    input_file_block_start,
    input_file_name,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from reelstar.operators.frames import measure, union_all
from reelstar.operators.sizing import hot_keys
from reelstar.operators.sparse_joins import split_by_bloom_filter
from reelstar.session import stage

# A longer IN list would match nearly every file, so it would not help data skipping.
MAX_IN_LIST_VALUES = 200

# Maximum file count and rows per file for sorting each file independently.
MAX_SORTED_FILES = 512
MAX_SORTED_ROWS = 4_000_000

# Leading rows sampled to decide whether a full scan for runs of equal values is worthwhile.
PROBE_ROWS = 10_000


def cluster_by_range(
    table: DataFrame, columns: Sequence[str], unique_key: str
) -> DataFrame:
    """Sort a file-backed table into disjoint ranges of `columns`, one per output file.

    `unique_key` is the last sort key, which lets a skewed value span multiple files.
    If the input files already have disjoint ranges, each is sorted independently without a shuffle.
    """
    files = file_ranges(table, columns).take(MAX_SORTED_FILES + 1)
    can_sort_per_file = all(
        not file["overlaps"] and file["rows"] <= MAX_SORTED_ROWS for file in files
    )
    if not (can_sort_per_file and 1 < len(files) <= MAX_SORTED_FILES):
        return table.orderBy(*columns, unique_key)
    path = col("_metadata.file_path")
    partitioned = _one_partition_per_range(
        table, [path == file["file"] for file in files], none=path == ""
    )
    return partitioned.sortWithinPartitions(*columns, unique_key)


def grouped(df: DataFrame, column: str) -> DataFrame:
    """Cluster rows so that each value of `column` is written contiguously to one file.

    If the table is already mostly clustered, contiguous runs stay in place and the rest is shuffled.
    Only hot keys that would overload a task are split across multiple files.
    """
    partition_keys = [col(column)]
    if hot_values := hot_keys(df, [column])[column]:
        partition_keys.append(
            when(
                col(column).isin(hot_values), F.hash(spark_partition_id(), *df.columns)
            )
        )
    if not _appears_clustered(df, column):
        return df.repartition(*partition_keys).sortWithinPartitions(column)
    to_shuffle, clustered = split_by_bloom_filter(
        df, stage(_non_contiguous_values(df, column)), [column]
    )
    return union_all(
        [
            clustered,
            to_shuffle.repartition(*partition_keys).sortWithinPartitions(column),
        ]
    )


def _appears_clustered(df: DataFrame, column: str) -> bool:
    sample = df.select(column).take(PROBE_ROWS)
    return 2 * sum(1 for _ in groupby(sample)) < len(sample)


def _non_contiguous_values(df: DataFrame, column: str) -> DataFrame:
    """Return the values whose rows are not contiguous within a single file block."""
    block_id = xxhash64(input_file_name(), input_file_block_start())
    positions = df.select(
        column, block_id.alias("_block"), monotonically_increasing_id().alias("_row")
    )
    has_gaps = F.max("_row") - F.min("_row") >= count("*")
    is_fragmented = has_gaps | (F.min("_block") != F.max("_block"))
    values = positions.groupBy(column).agg(is_fragmented.alias("_scattered"))
    return values.filter("_scattered").select(column)


def skipping_filter(df: DataFrame, column: str) -> Column:
    """Build a data-skipping predicate that matches every value of `column` in `df`."""
    values = [
        value for (value,) in df.select(column).distinct().take(MAX_IN_LIST_VALUES + 1)
    ]
    use_in_list = len(values) <= MAX_IN_LIST_VALUES and None not in values
    return col(column).isin(values) if use_in_list else lit(True)


def file_ranges(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return per-file statistics: the row count, the min and max of `columns`, and whether that
    range `overlaps` another file's by more than a shared boundary value."""
    values = struct(*columns)
    file_stats = table.groupBy(col("_metadata.file_path").alias("file")).agg(
        count("*").alias("rows"),
        F.min(values).alias("low"),
        F.max(values).alias("high"),
    )
    window = Window.orderBy("low", "high")
    preceding_max = F.max("high").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (preceding_max > col("low")) | (lead("low").over(window) < col("high"))
    return file_stats.withColumn("overlaps", coalesce(overlaps, lit(False)))


def partition_for_files(table: DataFrame, num_files: int, key: str) -> DataFrame:
    """Partition a file-backed table evenly for writing exactly `num_files` files.

    Each write task reads one range of the integer `key`. Rows are only shuffled if the key
    distribution is too skewed for that.
    """
    if num_files == 1:
        return table.coalesce(1)
    key_stats = measure(table, low=F.min(key), high=F.max(key), filled=count(key))
    if 0 < key_stats["filled"] == key_stats["row_count"]:
        key_span = key_stats["high"] - key_stats["low"] + 1
        bounds = [
            key_stats["low"] + key_span * index // num_files
            for index in range(num_files + 1)
        ]
        predicates = [col(key).between(low, high - 1) for low, high in pairwise(bounds)]
        counts = table.agg(*map(count_if, predicates)).first()
        if max(counts) <= 2 * min(counts):
            return _one_partition_per_range(
                table, predicates, none=col(key) < key_stats["low"]
            )
    return table.repartition(num_files)


def _one_partition_per_range(
    table: DataFrame, predicates: Sequence[Column], none: Column
) -> DataFrame:
    # Spark would run a union of only single-partition inputs as one task. An extra scan filtered
    # by `none`, which matches no rows, keeps the partitions separate and writes no file.
    return union_all(
        [
            *(table.filter(predicate).coalesce(1) for predicate in predicates),
            table.filter(none),
        ]
    )
