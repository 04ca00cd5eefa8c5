"""Partition a sorted corpus into shards, minimizing the largest shard without splitting groups."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    from_json,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    when,
    xxhash64,
)

from reelstar.llm.corpus import (
    deduplicate_documents,
    partition_offsets,
    unique_column_name,
    text_or_empty,
)
from reelstar.operators.sizing import partitions_for
from reelstar.session import stage, stage_and_count

# Number of subranges a row range is split into when it contains a shard boundary.
FAN_OUT = 1024


class GroupRange(NamedTuple):
    """A range of consecutive groups that share the same `first_row // width`."""

    first_row: int
    size: int
    groups: int
    width: int


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    group_key: Column | None = None,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Add `size`, `shard` and `slot` to the documents, replacing any columns with those names.

    Documents are sorted by `group_key` (default: a hash of the text), then by id. Null keys form
    their own group. Each shard is a contiguous range of whole groups, chosen to minimize the size
    of the largest shard. A document's size is its UTF-8 byte length plus one, and slots are
    zero-based. If there are too few groups, the trailing shards are empty. Rows are materialized in
    order, so writing them with `partitionBy("shard")` needs no additional shuffle.

    Rows with a null id are dropped and the rest are deduplicated by id. Null text has size 1 and is
    grouped with empty text. Other columns pass through, and empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    key_col = unique_column_name(docs, "group_key")
    row_col = unique_column_name(docs, "row")
    keyed_docs = deduplicate_documents(docs).withColumns(
        {
            key_col: xxhash64(text_or_empty()) if group_key is None else group_key,
            "size": octet_length(text_or_empty()).cast("bigint") + 1,
        }
    )
    # Range partition on both group key and id so that even a skewed group spans many tasks.
    partitioned = keyed_docs.repartitionByRange(partitions_for(docs), key_col, "doc_id")
    sorted_docs, n_rows = _with_row_numbers(
        partitioned.sortWithinPartitions(key_col, "doc_id"), row_col
    )
    groups = sorted_docs.groupBy(key_col).agg(
        F.min(row_col).alias("first_row"), F.sum("size").alias("size")
    )

    shard_starts = _find_shard_starts(
        stage(groups.drop(key_col)), n_rows, n_shards, fan_out
    )
    shard = _interval_index(col(row_col), shard_starts)
    slot = col(row_col) - get(_array_literal(shard_starts), col("shard"))
    return (
        sorted_docs.withColumn("shard", shard)
        .withColumn("slot", slot)
        .drop(key_col, row_col)
    )


def minimax_cuts(ranges: list[GroupRange], n_shards: int) -> list[int]:
    """Return the cumulative size before each shard, at the minimum feasible greedy capacity.

    A range with multiple groups is treated as splittable at any offset. A single group larger than
    the capacity gets its own shard: the largest shard cannot be smaller than that group, and the
    remaining shards stay balanced.
    """
    offsets = list(accumulate((r.size for r in ranges), initial=0))

    def pack_greedily(capacity: int) -> list[int] | None:
        cuts, position = [], 0
        while position < offsets[-1]:
            if len(cuts) == n_shards:
                return None
            cuts.append(position)
            position += capacity
            i = bisect_right(offsets, position) - 1
            if i < len(ranges) and ranges[i].groups == 1:
                position = offsets[i] if offsets[i] > cuts[-1] else offsets[i + 1]
        return cuts

    low, high = 0, max(offsets[-1], 1)
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if pack_greedily(mid) is None else (low, mid)
    return pack_greedily(high)


def _find_shard_starts(
    groups: DataFrame, n_rows: int, n_shards: int, fan_out: int
) -> list[int]:
    """Return the first row number of each shard.

    Only per-range totals are collected to the driver. The capacity computed from them is a lower
    bound, so it is exact once every cut falls on a group boundary. Until then, ranges that contain
    a cut are subdivided.
    """
    width = 1
    while width * fan_out < n_rows:
        width *= fan_out
    ranges = _collect_group_ranges(groups, lit(width))
    while True:
        ranges.sort()
        offsets = list(accumulate((r.size for r in ranges), initial=0))
        index_by_cut = {
            cut: bisect_right(offsets, cut) - 1
            for cut in minimax_cuts(ranges, n_shards)
        }
        ranges_to_split = {
            ranges[i] for cut, i in index_by_cut.items() if offsets[i] != cut
        }
        if not ranges_to_split:
            return [ranges[i].first_row for i in index_by_cut.values()] or [0]

        ids_by_width = defaultdict(list)
        for r in ranges_to_split:
            ids_by_width[r.width].append(r.first_row // r.width)
        subrange_widths = (
            when(_range_id(lit(w)).isin(ids_by_width[w]), lit(w // fan_out))
            for w in ids_by_width
        )
        ranges = [r for r in ranges if r not in ranges_to_split]
        ranges += _collect_group_ranges(groups, coalesce(*subrange_widths))


def _range_id(width: Column) -> Column:
    return call_function("div", col("first_row"), width)


def _collect_group_ranges(groups: DataFrame, width: Column) -> list[GroupRange]:
    selected_groups = groups.withColumn("width", width).filter(isnotnull("width"))
    totals = selected_groups.groupBy("width", _range_id(col("width"))).agg(
        F.min("first_row").alias("first_row"),
        F.sum("size").alias("size"),
        count("*").alias("groups"),
    )
    return [GroupRange(*row) for row in totals.select(*GroupRange._fields).collect()]


def _with_row_numbers(sorted_df: DataFrame, row_col: str) -> tuple[DataFrame, int]:
    """Stage sorted rows and number them consecutively from 0. Return the rows and their count."""
    # The id has the row index in its lower 33 bits and the partition id in the upper bits.
    staged, n_rows = stage_and_count(
        sorted_df.withColumn(row_col, monotonically_increasing_id())
    )
    partition_id = shiftright(row_col, 33).cast("int")
    local_index = col(row_col).bitwiseAND(2**33 - 1)
    offsets = _array_literal(partition_offsets(staged, partition_id, lit(1)))
    return staged.withColumn(row_col, get(offsets, partition_id) + local_index), n_rows


def _array_literal(values: list[int]) -> Column:
    return from_json(lit(str(values)), "array<bigint>")


def _interval_index(value: Column, starts: list[int], base_index: int = 0) -> Column:
    """Binary search the ascending `starts` for the index of the last one that is <= `value`."""
    if len(starts) == 1:
        return lit(base_index)
    mid = len(starts) // 2
    lower = _interval_index(value, starts[:mid], base_index)
    upper = _interval_index(value, starts[mid:], base_index + mid)
    return when(value < starts[mid], lower).otherwise(upper)
