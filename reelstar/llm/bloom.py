"""A blocked Bloom filter, built and probed in Spark SQL."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    get,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from reelstar.llm.corpus import BROADCAST_BYTES, unique_column_name
from reelstar.session import stage

# A block is one cache line of eight 64-bit words. A key sets one bit in each word of one block.
BLOCK_WORDS = 8
BLOCK_BYTES = 8 * BLOCK_WORDS

# Gives a false positive rate of about 0.1%.
BYTES_PER_KEY = 2


class BloomFilter:
    """Approximate membership filter with no false negatives and a low false positive rate.

    Blocks are broadcast and their total size is capped at `max_bytes`. Beyond that cap, additional
    keys only increase the false positive rate.
    """

    def __init__(
        self, keys: DataFrame, n_keys: int, max_bytes: int = BROADCAST_BYTES
    ) -> None:
        """Build the filter from a single-column DataFrame with at most `n_keys` distinct keys."""
        self._n_blocks = max(min(n_keys * BYTES_PER_KEY, max_bytes) // BLOCK_BYTES, 1)
        block_id, bits = self._place(col("key"))
        masks = (call_function("shiftleft", lit(1).cast("bigint"), bit) for bit in bits)
        words = array(*map(bit_or, masks)).alias("words")
        self._blocks = stage(
            keys.toDF("key").groupBy(block_id.alias("number")).agg(words)
        )

    def probe(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Add a boolean `output_col` that is false only if `key` is definitely absent."""
        block_id, bits = self._place(key)
        block_col = unique_column_name(df, "block")
        words_col = unique_column_name(df, "words")
        blocks = broadcast(self._blocks.toDF(block_col, words_col))
        is_set = (getbit(get(words_col, i), bit) == 1 for i, bit in enumerate(bits))
        all_set = coalesce(reduce(and_, is_set), lit(False))
        joined = df.join(blocks, block_id == col(block_col), "left")
        return joined.withColumn(output_col, all_set).drop(block_col, words_col)

    def _place(self, key: Column) -> tuple[Column, list[Column]]:
        block_hash = xxhash64(key)
        bit_hash = xxhash64(block_hash)
        bits = [shiftright(bit_hash, 6 * i).bitwiseAND(63) for i in range(BLOCK_WORDS)]
        return pmod(block_hash, lit(self._n_blocks)), [bit.cast("int") for bit in bits]
