"""Skew-aware joins from large tables to their dimensions.

No broadcast hints are used: Spark broadcasts a dimension when it is small enough. Otherwise, hot
keys are spread across tasks by adaptive query execution (AQE) or by salting. AQE splits skewed
partitions automatically, but uses compressed size and so misses large groups of duplicates. Rows
read directly from a table may contain such groups, so they are salted based on key frequency.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from reelstar.operators.sizing import (
    hot_keys,
    is_broadcastable,
    shuffle_partitions,
    repartition_by_keys,
)

_SLICE = "_slice"
_SALT = "_salt"


def lookup(
    rows: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join duplicate-free rows to a dimension, using a plan eligible for AQE skew splitting."""
    join_keys = [on] if isinstance(on, str) else list(on)
    return rows.join(_allow_skew_split(dimension, join_keys), join_keys, how)


def lookup_salted(
    rows: DataFrame,
    dimensions: Mapping[str, DataFrame],
    how: str = "inner",
    even: bool = True,
) -> DataFrame:
    """Join `rows` to each entry in `dimensions`, a mapping of join column to dimension.

    If any dimension is too large to broadcast, the rows are sampled once to find hot keys to salt.
    With `even`, partitions are assumed balanced and are not coalesced, which keeps each sort small.
    Pass `even=False` if many keys may be null, so that AQE can coalesce and split partitions.
    """
    hot_values = _find_keys_to_salt(rows, dimensions)
    joined = _with_slice(rows) if any(hot_values.values()) else rows
    for column, dimension in dimensions.items():
        joined, salted_dimension, join_keys = _salt_join_sides(
            joined, dimension, column, hot_values[column]
        )
        if even and not is_broadcastable(dimension):
            joined = repartition_by_keys(joined, *join_keys)
        joined = lookup(joined, salted_dimension, join_keys, how).drop(_SALT)
    added_columns = [
        name for name in joined.columns if name not in (*rows.columns, _SLICE)
    ]
    return joined.select(*rows.columns, *added_columns)


def keep_known(rows: DataFrame, **keys: DataFrame) -> DataFrame:
    """Keep rows where each named column has a match in its single-column DataFrame of keys."""
    return lookup_salted(
        rows, {name: _key_set(keys[name], name) for name in keys}, "left_semi"
    )


def find_orphans(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Return rows whose `column` is null or missing from the single-column DataFrame `keys`."""
    return lookup_salted(
        rows, {column: _key_set(keys, column)}, "left_anti", even=False
    )


def lookup_as_of(
    facts: DataFrame, versions: DataFrame, key: str, timestamp_column: str
) -> DataFrame:
    """Left join each fact to the dimension version that was valid at `timestamp_column`.

    A version is valid from `effective_date` (inclusive) to `end_date` (exclusive). The join is
    a salted equi-join on the key, so a fact is only compared with the versions of its own key.
    """
    hot_values = _find_keys_to_salt(facts, {key: versions})[key]
    facts, versions, join_keys = _salt_join_sides(
        _with_slice(facts) if hot_values else facts, versions, key, hot_values
    )
    key_aliases = {name: f"_version_{name}" for name in join_keys}
    join_conditions = [
        *(col(name) == col(key_aliases[name]) for name in join_keys),
        col("effective_date") <= col(timestamp_column),
        col(timestamp_column) < col("end_date"),
    ]
    candidates = _allow_skew_split(versions, join_keys).withColumnsRenamed(key_aliases)
    return facts.join(candidates, join_conditions, "left").drop(
        _SLICE, _SALT, *key_aliases.values()
    )


def _key_set(keys: DataFrame, column: str) -> DataFrame:
    # Duplicate keys are harmless in a broadcast, but a shuffle would send them all to one task.
    keys = keys.toDF(column)
    return keys if is_broadcastable(keys) else keys.distinct()


def _find_keys_to_salt(
    rows: DataFrame, dimensions: Mapping[str, DataFrame]
) -> dict[str, list]:
    shuffle_columns = [
        column for column in dimensions if not is_broadcastable(dimensions[column])
    ]
    return {column: [] for column in dimensions} | hot_keys(rows, shuffle_columns)


def _with_slice(rows: DataFrame) -> DataFrame:
    # Unlike a random salt, the input partition id is stable across task retries.
    return rows.withColumn(_SLICE, spark_partition_id() % _slice_count(rows))


def _slice_count(rows: DataFrame) -> int:
    return 4 * shuffle_partitions(rows)


def _salt_join_sides(
    rows: DataFrame, dimension: DataFrame, column: str, hot_values: list
) -> tuple[DataFrame, DataFrame, list[str]]:
    if not hot_values:
        return rows, dimension, [column]
    is_hot = col(column).isin(hot_values)
    salt = when(is_hot, col(_SLICE)).otherwise(0)
    exploded_salts = explode(
        sequence(lit(0), when(is_hot, _slice_count(rows) - 1).otherwise(0))
    )
    return (
        rows.withColumn(_SALT, salt),
        dimension.withColumn(_SALT, exploded_salts),
        [column, _SALT],
    )


def _allow_skew_split(dimension: DataFrame, keys: Sequence[str]) -> DataFrame:
    # AQE splits a skewed join only if both sides read directly from a shuffle. A dimension just
    # grouped by its key would reuse that partitioning instead. `greatest(key, key)` preserves the
    # value but hides the partitioning from the optimizer, which forces the shuffle.
    return dimension.withColumns({key: greatest(key, key) for key in keys})
