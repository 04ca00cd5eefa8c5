"""Uniform sampling with an exact sample size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, least, lit, sequence, xxhash64

from reelstar.operators.keys import assign_keys
from reelstar.session import stage_and_count

# Maximum number of duplicates of one row that a task generates sample keys for at a time.
COPIES_PER_BLOCK = 1_000_000


def exact_sample(df: DataFrame, size: int, seed: int, threshold: int = 0) -> DataFrame:
    """Sample exactly `size` rows without replacement.

    Inputs with at most `max(size, threshold)` rows are returned unchanged.

    Each row gets a sample key hashed from its values, the seed and its index among its duplicates.
    The rows with the lowest keys are selected, so the sample is independent of input order and
    partitioning. Only keys below a cutoff that almost certainly retains `size` rows are sorted.
    """
    row_count = df.count()
    if row_count <= max(size, threshold):
        return df
    keyed_df = _with_sample_keys(df, seed, row_count)
    expected_count = size + 6 * math.sqrt(size) + 36
    while True:
        candidates, count = stage_and_count(
            keyed_df.filter(col("_ticket") <= expected_count / row_count)
        )
        if count >= size:
            break
        expected_count *= 2
    ranked = assign_keys(candidates, ["_ticket", *df.columns], "_rank")
    return ranked.filter(col("_rank") <= size).select(df.columns)


def _with_sample_keys(df: DataFrame, seed: int, row_count: int) -> DataFrame:
    # xxhash64 skips nulls, so hash the null flags too; otherwise (x, null) and (null, x) collide.
    row_hash = xxhash64(lit(seed), *df.columns, *map(isnull, df.columns))
    block_starts = sequence(lit(1), "_copies", lit(COPIES_PER_BLOCK))
    blocks = (
        df.groupBy(df.columns)
        .agg(F.count("*").alias("_copies"))
        .select("*", row_hash.alias("_identity"), explode(block_starts).alias("_first"))
    )
    if row_count > COPIES_PER_BLOCK:
        overflow_blocks = blocks.filter(col("_first") > 1).repartition(
            "_identity", "_first"
        )
        blocks = blocks.filter(col("_first") == 1).unionByName(overflow_blocks)
    copy_indices = sequence(
        "_first", least("_copies", col("_first") + (COPIES_PER_BLOCK - 1))
    )
    sample_key = (xxhash64("_identity", "_copy") / 2.0**64 + 0.5).alias("_ticket")
    return blocks.withColumn("_copy", explode(copy_indices)).select(
        *df.columns, sample_key
    )
