"""DataFrame size estimation and key skew detection for choosing a shuffle strategy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

# Target range of input file bytes per task. Smaller tasks are not worth the scheduling overhead.
SMALLEST_TASK_BYTES = 512 * 1024
MAX_TASK_BYTES = 32 * 1024**2

# Hot keys are detected from a row sample and must occur at least MIN_SAMPLE_COUNT times in it.
SAMPLE_FRACTION = 0.01
MIN_SAMPLE_COUNT = 20

# Only the most frequent keys are reported; remaining skew is left to adaptive query execution.
MAX_HOT_KEYS = 500


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for join-free plans."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by `keys` across all shuffle partitions, preventing AQE coalescing.

    AQE coalesces partitions by compressed size. Narrow rows need many times that much memory in a
    sort or hash table, and a coalesced partition would hold millions of them.
    """
    return df.repartition(shuffle_partitions(df), *keys)


def partitions_for(source_df: DataFrame, task_bytes: int = MAX_TASK_BYTES) -> int:
    """Choose a partition count for data derived from `source_df`, capped at the session setting."""
    size_bytes = estimated_bytes(source_df)
    cores = source_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        size_bytes // task_bytes, min(cores, size_bytes // SMALLEST_TASK_BYTES + 1)
    )
    return min(num_partitions, shuffle_partitions(source_df))


def hot_keys(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Return, per column, the values frequent enough to fill half an average shuffle partition.

    All columns are counted in one scan.
    """
    if not columns:
        return {}
    sample = df.select(*columns).sample(SAMPLE_FRACTION, seed=0)
    grouped = sample.groupingSets([[], *([column] for column in columns)], *columns)
    counts = (
        grouped.count()
        .orderBy(desc("count"))
        .take(len(columns) * (MAX_HOT_KEYS + 1) + 1)
    )
    sample_size = max((row["count"] for row in counts), default=0)
    threshold = max(sample_size / (2 * shuffle_partitions(df)), MIN_SAMPLE_COUNT)
    hot_rows = [row for row in counts if row["count"] >= threshold]
    return {
        name: [row[name] for row in hot_rows if row[name] is not None]
        for name in columns
    }
