"""Find pairs of members that frequently co-occur in the same groups."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from reelstar.operators.joins import lookup
from reelstar.operators.keys import count_keys_by_side
from reelstar.operators.ranking import top_k
from reelstar.operators.sizing import shuffle_partitions
from reelstar.session import stage, stage_and_count

# A group is treated as skewed if the cross join of its members would exceed this many rows.
SKEWED_GROUP_PAIRS = 100_000


def find_recurring_pairs(
    left: DataFrame,
    right: DataFrame,
    min_shared: int,
    crowded_pairs: int = SKEWED_GROUP_PAIRS,
) -> DataFrame:
    """Return all co-occurrences (group, left, right) of pairs sharing at least `min_shared` groups.

    Both inputs have the columns (group, member). The result may also include less frequent pairs,
    but never a member that belongs to fewer than `min_shared` groups.

    Prefix filtering avoids a full cross join of skewed groups. Each left member defers its
    `min_shared - 1` largest skewed groups, since a qualifying pair must also co-occur in another
    group. Only pairs found in the other groups are checked against the deferred ones, so none is
    missed. The rest of a skewed group is joined across all tasks in blocks of about `crowded_pairs`.
    """
    left = _filter_frequent_members(left, "left", min_shared)
    right = _filter_frequent_members(right, "right", min_shared)
    group_sizes = count_keys_by_side(
        {"lefts": left.select("group"), "rights": right.select("group")}
    )
    pair_count = col("lefts").cast("double") * col("rights")
    skewed_groups = group_sizes.withColumnRenamed("key", "group").filter(
        pair_count > crowded_pairs
    )
    skewed_groups, skewed_count = stage_and_count(skewed_groups)
    if not skewed_count:
        return left.join(right, "group")

    skewed_left = lookup(left, skewed_groups, "group")
    largest_groups = top_k(
        skewed_left, [pair_count.desc(), "group"], min_shared - 1, by=["left"]
    )
    deferred = stage(largest_groups.select(left.columns))
    remaining = skewed_left.join(deferred, left.columns, "left_anti")
    block_pairs = _pair_in_blocks(
        remaining, lookup(right, skewed_groups, "group"), isqrt(crowded_pairs)
    )
    cooccurrences = (
        lookup(left, skewed_groups, "group", "left_anti")
        .join(right, "group")
        .union(block_pairs)
    )
    candidates = lookup(
        cooccurrences.select("left", "right").distinct(), deferred, "left"
    )
    return cooccurrences.unionByName(
        lookup(candidates, right, right.columns, "left_semi")
    )


def _filter_frequent_members(
    memberships: DataFrame, member_column: str, min_groups: int
) -> DataFrame:
    deduplicated = stage(memberships.toDF("group", member_column).distinct())
    frequent_members = (
        deduplicated.groupBy(member_column).count().filter(col("count") >= min_groups)
    )
    return stage(
        lookup(deduplicated, frequent_members, member_column, "left_semi").select(
            "group", member_column
        )
    )


def _pair_in_blocks(left: DataFrame, right: DataFrame, block_size: int) -> DataFrame:
    """Cross join each group's members block by block. Both inputs must include the group sizes."""
    join_keys = ["group", "left_block", "right_block"]

    def partition_by_block(df: DataFrame, side: str, other_side: str) -> DataFrame:
        num_blocks, num_other_blocks = (
            ceil(col(f"{s}s") / block_size) for s in (side, other_side)
        )
        replicated = df.select(
            "group",
            side,
            pmod(xxhash64(side), num_blocks).alias(f"{side}_block"),
            explode(sequence(lit(0), num_other_blocks - 1)).alias(
                f"{other_side}_block"
            ),
        )
        # The inputs are small relative to the join output, so AQE must not coalesce the partitions.
        return replicated.repartition(shuffle_partitions(df), *join_keys)

    joined = partition_by_block(left, "left", "right").join(
        partition_by_block(right, "right", "left"), join_keys
    )
    return joined.select("group", "left", "right")
