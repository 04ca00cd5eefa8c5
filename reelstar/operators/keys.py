"""Natural and surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    from_json,
    get,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from reelstar.operators.frames import union_all
from reelstar.operators.joins import lookup_salted
from reelstar.operators.ranking import top_k
from reelstar.operators.sizing import (
    SAMPLE_FRACTION,
    is_broadcastable,
    repartition_by_keys,
)
from reelstar.session import materialize

# `monotonically_increasing_id` puts the row index in the low bits and the partition id above them.
_ROW_BITS = 33

_RANGE = "_range"
_STRICT_WINDOWS_SETTING = "spark.sql.requireAllClusterKeysForDistribution"


def smallest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, keeping the smallest row by the remaining columns, left to right.

    Each task reduces its rows before the shuffle, so heavily duplicated keys add no extra cost.
    The result does not depend on input order.
    """
    value_columns = [name for name in df.columns if name not in keys]
    return top_k(df, value_columns, 1, by=keys).select(*keys, *value_columns)


def assign_keys(
    df: DataFrame,
    order: Sequence[str | Column],
    key: str,
    after: int | Column = 0,
    ranges: int | None = None,
) -> DataFrame:
    """Add consecutive surrogate keys as column `key`, sorted by `order` and starting at `after + 1`.

    A global window would sort the table in a single task. Instead, rows are range-partitioned and
    numbered within each partition, and only the partition counts are collected to compute offsets.
    Range bounds are sampled, so the sorted rows are materialized before they are counted.

    Ties in `order` are broken by input partition id, which spreads large groups of duplicates
    across several ranges. Keys are deterministic as long as only identical rows tie.
    Duplicates compress so well that adaptive query execution (AQE) would coalesce those ranges
    again, so set the partition count with `ranges` if the input may contain them.
    """
    tagged = df.withColumn("_origin", spark_partition_id())
    partitioned = tagged.repartitionByRange(
        *([ranges] if ranges else []), *order, "_origin"
    )
    return _with_row_numbers(
        partitioned.sortWithinPartitions(*order).select(df.columns), key, after
    )


def assign_keys_in_place(
    ranged: DataFrame, order: Sequence[str], key: str
) -> DataFrame:
    """Assign keys from 1 to rows already range-partitioned by `order`, without a shuffle."""
    return _with_row_numbers(ranged.sortWithinPartitions(*order), key, 0)


def assign_keys_by_owner(
    df: DataFrame,
    owners: DataFrame,
    order: Sequence[str],
    key: str,
    ranges: int,
    skip: Column,
    members: DataFrame | None = None,
) -> DataFrame:
    """Look up each row's foreign key in `owners` and assign surrogate keys from 1, in one shuffle.

    `owners` is the parent dimension: a unique natural key shared with `df`, and the key to add (null
    if unmatched). Rows are numbered by natural key, then `order`. Rows matching `skip` get a null key
    and leave no gap. All rows of an owner go to one task, so the natural key must not be skewed.

    `members` is a second dimension of the same form, whose key replaces its natural key, which may
    be skewed. Its rows are replicated to the ranges that reference them, saving a wide-row shuffle.
    """
    natural_key = owners.columns[0]
    if members is not None and (is_broadcastable(members) or _windows_reshuffle(df)):
        member_key = members.columns[0]
        df = lookup_salted(df, {member_key: members}, "left").drop(member_key)
        members = None
    with_owners = df.unionByName(owners, allowMissingColumns=True)
    if members is None:
        resolved = _propagate_foreign_keys(
            with_owners.repartitionByRange(ranges, natural_key), *owners.columns
        )
    else:
        bounds = _range_bounds(with_owners, natural_key, ranges)
        referenced_members = _members_by_range(
            _with_range(df, natural_key, bounds), members
        )
        combined = _with_range(with_owners, natural_key, bounds).unionByName(
            referenced_members, allowMissingColumns=True
        )
        resolved = _propagate_foreign_keys(
            combined.repartitionById(len(bounds) + 1, _RANGE), *members.columns, _RANGE
        )
        resolved = _propagate_foreign_keys(
            resolved.drop(members.columns[0]), *owners.columns, _RANGE
        ).drop(_RANGE)
    return _with_row_numbers(
        resolved.sortWithinPartitions(skip, natural_key, *order), key, 0, skip
    )


def _windows_reshuffle(df: DataFrame) -> bool:
    # With this setting, a window within a range triggers another shuffle and loses the range order.
    return df.sparkSession.conf.get(_STRICT_WINDOWS_SETTING).lower() == "true"


def _propagate_foreign_keys(
    combined: DataFrame, natural_key: str, foreign_key: str, *partition_columns: str
) -> DataFrame:
    """Copy `foreign_key` from the dimension rows of a union to its fact rows, and return the facts."""
    resolved = combined.withColumn(
        "_found",
        F.max(foreign_key).over(Window.partitionBy(natural_key, *partition_columns)),
    )
    return (
        resolved.filter(isnull(foreign_key))
        .drop(foreign_key)
        .withColumnRenamed("_found", foreign_key)
    )


def _range_bounds(df: DataFrame, column: str, ranges: int) -> list:
    """Return the lower bounds of ranges with roughly equal row counts, excluding the first."""
    sample = df.select(column).dropna().sample(SAMPLE_FRACTION, seed=0)
    by_partition = sample.repartitionByRange(ranges, column).groupBy(
        spark_partition_id()
    )
    return sorted(bound for _, bound in by_partition.agg(F.min(column)).collect())[1:]


def _with_range(df: DataFrame, column: str, bounds: list) -> DataFrame:
    """Add the range index (number of sorted `bounds` at or below `column`) using binary search."""
    df = df.withColumn(_RANGE, lit(0))
    bounds_array = lit(bounds)
    for power in reversed(range(len(bounds).bit_length())):
        meets_bound = get(bounds_array, col(_RANGE) + (2**power - 1)) <= col(column)
        df = df.withColumn(
            _RANGE, col(_RANGE) + when(meets_bound, 2**power).otherwise(0)
        )
    return df


def _members_by_range(df: DataFrame, members: DataFrame) -> DataFrame:
    """Replicate each dimension member once per range that references it."""
    natural_key = members.columns[0]
    ranges_by_key = df.groupBy(natural_key).agg(collect_set(_RANGE).alias(_RANGE))
    return ranges_by_key.join(
        repartition_by_keys(members, natural_key), natural_key
    ).withColumn(_RANGE, explode(_RANGE))


def _with_row_numbers(
    ranges: DataFrame, key: str, after: int | Column, skip: Column | None = None
) -> DataFrame:
    indexed = materialize(ranges.select(monotonically_increasing_id().alias(key), "*"))
    partition_id = shiftright(key, _ROW_BITS).cast("int")
    row_index = col(key).bitwiseAND((1 << _ROW_BITS) - 1)
    needs_key = lit(True) if skip is None else ~skip
    row_number = (
        _partition_row_offset(indexed, partition_id, needs_key) + row_index + after + 1
    )
    return indexed.withColumn(
        key, row_number if skip is None else when(needs_key, row_number)
    )


def _partition_row_offset(
    indexed: DataFrame, partition_id: Column, needs_key: Column
) -> Column:
    num_partitions = indexed.rdd.getNumPartitions()
    if num_partitions <= 1:
        return lit(0)
    counts = dict(indexed.filter(needs_key).groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(index, 0) for index in range(num_partitions)), initial=0
    )
    return get(from_json(lit(str(list(offsets))), "array<bigint>"), partition_id)


def highest_key(table: DataFrame, key: str) -> Column:
    """Return the table's maximum surrogate key, or 0 if none is positive, as a scalar subquery."""
    return table.agg(greatest(F.max(key), lit(0))).scalar()


def count_keys_by_side(sides: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per distinct `key` across all sides, with its row count on each side.

    Each side is a single-column DataFrame. Overlap, fan-out, duplicates and orphans can be derived
    from the result, using one pre-aggregated shuffle instead of one join per pair of sides.
    """
    tagged = union_all(
        side.toDF("key").withColumn("side", lit(index))
        for index, side in enumerate(sides.values())
    )
    counts = [
        count_if(col("side") == index).alias(name) for index, name in enumerate(sides)
    ]
    return tagged.groupBy("key").agg(*counts)
