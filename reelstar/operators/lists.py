"""Explode cleaned comma-separated lists into rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    trim,
)

from reelstar.functions.cleansing import UNKNOWN
from reelstar.functions.lists import split_comma_list


def vocabulary(df: DataFrame, column: str, item_column: str) -> DataFrame:
    """Return the distinct trimmed, non-empty items of a list column, including `Unknown`."""
    items = df.select(explode(split_comma_list(col(column))).alias(item_column))
    return (
        items.select(trim(item_column).alias(item_column))
        .filter(col(item_column) != "")
        .distinct()
    )


def explode_ordered(
    df: DataFrame, key: str, column: str, position_column: str, item_column: str
) -> DataFrame:
    """Explode a list column into trimmed items with 0-based positions, skipping `Unknown` lists.

    Empty items are dropped after numbering, so the remaining items keep their original positions.
    """
    known = df.filter(col(column) != UNKNOWN)
    items = known.select(
        key,
        posexplode(split_comma_list(col(column))).alias(position_column, item_column),
    )
    return items.withColumn(item_column, trim(item_column)).filter(
        col(item_column) != ""
    )


def explode_roles(
    df: DataFrame,
    key: str,
    columns_by_role: Mapping[str, str],
    role_column: str,
    item_column: str,
) -> DataFrame:
    """Explode several list columns into items tagged by role, dropping empty and `Unknown` items."""
    role_structs = [
        struct(lit(role).alias(role_column), col(column).alias("_list"))
        for role, column in columns_by_role.items()
    ]
    return (
        df.select(key, inline(array(*role_structs)))
        .select(
            key, role_column, explode(split_comma_list(col("_list"))).alias(item_column)
        )
        .withColumn(item_column, trim(item_column))
        .filter(~col(item_column).isin("", UNKNOWN))
    )
