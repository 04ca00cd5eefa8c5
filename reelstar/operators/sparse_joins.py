"""Joins between a large table and a change set that matches only a small fraction of its rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from reelstar.operators.joins import lookup
from reelstar.operators.sizing import is_broadcastable
from reelstar.session import stage

# Maximum Bloom filter size in 64-bit words. Saturation adds false positives, never false negatives.
MAX_FILTER_WORDS = 2**20
KEYS_PER_WORD = 4
BITS_PER_KEY = 3


def lookup_sparse(
    df: DataFrame, changes: DataFrame, on: str | Sequence[str], how: str
) -> DataFrame:
    """Run a `left`, `left_semi` or `left_anti` join of stored rows on integer or string keys.

    If `changes` is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only the rows that pass it are shuffled.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    changes = changes if how == "left" else changes.select(join_keys)
    if is_broadcastable(changes):
        return lookup(df, changes, join_keys, how)

    candidates, unmatched = split_by_bloom_filter(df, changes, join_keys)
    joined = lookup(candidates, changes, join_keys, how)
    return (
        joined
        if how == "left_semi"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def split_by_bloom_filter(
    df: DataFrame, changes: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `changes` on `join_keys` and rows that definitely do not.

    `df` is not shuffled, and rows with the same key always end up in the same output.
    """
    key_hash = xxhash64(*(col(key).cast("string") for key in join_keys))
    num_words = min(changes.count() // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    word_index = shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % num_words
    bitmask = _bits(key_hash)
    bloom_filter = stage(
        changes.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined.filter(may_match).select(df.columns), joined.filter(
        ~may_match
    ).select(df.columns)


def _bits(key_hash: Column) -> Column:
    offsets = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("bigint"), offset) for offset in offsets
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
