"""Top-k ranking and share-of-total calculations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k(
    df: DataFrame, order_by: Sequence[str | Column], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows by `order_by`, overall or per group, with a 1-based rank in `place`.

    Each partition is first limited to `k` rows per group, to avoid shuffling a whole group to one
    task. Spark does this automatically up to a configured `k`; above that it is done explicitly.
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    elif k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        with_partition_id = df.withColumn("_slice", spark_partition_id())
        df = _filter_by_rank(with_partition_id, order_by, k, [*by, "_slice"]).drop(
            "_slice"
        )
    return _filter_by_rank(df, order_by, k, by)


def _filter_by_rank(
    df: DataFrame, order_by: Sequence[str | Column], k: int, by: Sequence[str]
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def with_share(
    counts: DataFrame, count_column: str, share_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each aggregated row's share of the total count, overall or per group."""
    if by:
        total = F.sum(count_column).over(Window.partitionBy(*by))
    else:
        total = counts.agg(F.sum(count_column)).scalar()
    return counts.withColumn(share_column, col(count_column) / total)
