"""Profiling for all-string tables. Each profile covers all requested columns in one query.

Values that are empty or exactly `\\N` are treated as null, as they are when read from a file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnull,
    lit,
    posexplode,
    regr_count,
    size,
    theta_sketch_estimate,
    trim,
    try_divide,
    when,
)

from reelstar.functions.cleansing import (
    null_if_empty,
    is_number,
    number_or_null,
    matches_any,
)
from reelstar.functions.lists import split_comma_list
from reelstar.functions.measures import (
    correlation,
    distinct_sketch,
    percentage,
    ratio,
    total,
)
from reelstar.operators.frames import (
    literal_rows,
    alias_columns,
    union_all,
    summary_rows,
)
from reelstar.operators.keys import count_keys_by_side
from reelstar.operators.ranking import top_k

# Placeholder strings for missing values, keyed by the output column that counts them.
PLACEHOLDERS = {
    "empty_string_count": "",
    "none_literal_count": "none",
    "unknown_literal_count": "unknown",
}

# A column is considered numeric if more than this percentage of its non-null values are numbers.
NUMERIC_PERCENT = 80


def _unpivot_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cells = df.unpivot([], list(columns), "column_name", "cell")
    return cells.withColumn("cell", null_if_empty(col("cell")))


def _include_all_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Add a null row per column so that columns with no values still appear in the aggregation.
    null_rows = ({"column_name": column} for column in columns)
    padding_df = literal_rows(df.sparkSession, null_rows, "column_name string")
    return df.unionByName(padding_df, allowMissingColumns=True)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null, exact distinct and placeholder counts and a quality flag for each column."""
    cell, row_count = col("cell"), col("count")
    frequencies = _unpivot_cells(df, df.columns).groupBy("column_name", "cell").count()
    placeholder_counts = {
        name: total(row_count, matches_any(cell, value))
        for name, value in PLACEHOLDERS.items()
    }
    counts = (
        _include_all_columns(frequencies, df.columns)
        .groupBy("column_name")
        .agg(
            total(row_count).alias("total_rows"),
            total(row_count, cell.isNull()).alias("null_count"),
            count(cell).alias("unique_count"),
            *alias_columns(placeholder_counts),
        )
    )
    profile = counts.select(
        "column_name",
        "total_rows",
        "null_count",
        percentage(col("null_count"), col("total_rows"), 2).alias("null_pct"),
        "unique_count",
        percentage(col("unique_count"), col("total_rows"), 2).alias("cardinality_pct"),
        *PLACEHOLDERS,
    )
    is_flagged = greatest("null_pct", "empty_string_count", "none_literal_count") > 0
    return profile.withColumn("flagged", is_flagged)


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return non-null and approximate distinct counts per column, shuffling only sketches."""
    return summary_rows(
        df.withColumns({column: null_if_empty(col(column)) for column in df.columns}),
        (
            {
                "column_name": column,
                "filled_count": count(column),
                "approx_distinct": theta_sketch_estimate(distinct_sketch(col(column))),
            }
            for column in df.columns
        ),
    )


def find_numeric_columns(df: DataFrame) -> DataFrame:
    """Count non-null and numeric values per column, and flag columns that are mostly numeric."""
    counts = summary_rows(
        df,
        (
            {
                "column_name": column,
                "filled_count": count(null_if_empty(col(column))),
                "numeric_count": count_if(is_number(col(column))),
            }
            for column in df.columns
        ),
    )
    is_mostly_numeric = (
        col("numeric_count") * 100 > col("filled_count") * NUMERIC_PERCENT
    )
    return counts.withColumn("likely_numeric", is_mostly_numeric)


def correlate_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are numeric."""
    numeric_df = df.select(
        *(number_or_null(col(column)).alias(column) for column in columns)
    )
    return summary_rows(
        numeric_df,
        (
            {
                "column_a": a,
                "column_b": b,
                "pair_count": regr_count(a, b),
                "correlation": correlation(col(a), col(b)),
            }
            for a, b in combinations(columns, 2)
        ),
    )


def example_values(df: DataFrame, key_columns: Sequence[str], k: int) -> DataFrame:
    """Return each column's first `k` non-null values in lexicographic key order, null keys last."""
    key_exprs = {
        f"_key{index}": null_if_empty(col(column))
        for index, column in enumerate(key_columns)
    }
    order_by = [asc_nulls_last(name) for name in (*key_exprs, "example")]
    keys = alias_columns(key_exprs)

    # Scan each column separately with a top-k heap, which is cheaper than sorting all values.
    def get_examples(column: str) -> DataFrame:
        values = df.select(*keys, null_if_empty(col(column)).alias("example")).dropna(
            subset="example"
        )
        return values.orderBy(order_by).limit(k).withColumn("column_name", lit(column))

    examples = top_k(
        union_all(map(get_examples, df.columns)), order_by, k, by=["column_name"]
    )
    return examples.select("column_name", "place", "example")


def profile_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Summarize a key's completeness and uniqueness in one row, treating nulls as equal."""
    row_count = col("count")
    key_counts = df.groupBy(
        *(null_if_empty(col(column)).alias(column) for column in key_columns)
    ).count()
    profile = key_counts.agg(
        lit(",".join(key_columns)).alias("key_columns"),
        total(row_count).alias("total_rows"),
        total(row_count, reduce(or_, map(isnull, key_columns))).alias("null_rows"),
        count_if(row_count > 1).alias("duplicate_keys"),
        total(row_count - 1).alias("surplus_rows"),
    )
    return profile.withColumn("is_valid", greatest("null_rows", "duplicate_keys") == 0)


def _explode_list_items(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    lists = _unpivot_cells(df, columns).select(
        "column_name", split_comma_list(col("cell")).alias("items")
    )
    with_length = lists.withColumn("length", size("items"))
    return with_length.select(
        "column_name", "length", posexplode("items").alias("position", "item")
    )


def profile_lists(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return list length statistics and the distinct item count per comma-separated column."""
    item_stats = (
        _explode_list_items(df, columns)
        .groupBy("column_name", "item")
        .agg(
            count("*").alias("occurrences"),
            count_if(col("position") == 0).alias("lists_led"),
            F.min("length").alias("shortest"),
            F.max("length").alias("longest"),
        )
    )
    return (
        _include_all_columns(item_stats, columns)
        .groupBy("column_name")
        .agg(
            total(col("lists_led")).alias("filled_rows"),
            F.min("shortest").alias("min_values"),
            F.max("longest").alias("max_values"),
            ratio(F.sum("occurrences"), F.sum("lists_led"), 2).alias("avg_values"),
            count_if(trim("item") != "").alias("distinct_values"),
        )
    )


def top_list_items(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Return the `k` most frequent non-blank items per comma-separated column, unnormalized."""
    items = _explode_list_items(df, columns).filter(trim("item") != "")
    counts = items.groupBy("column_name", "item").agg(count("*").alias("occurrences"))
    ranked = top_k(counts, [desc("occurrences"), "item"], k, by=["column_name"])
    return ranked.select("column_name", "place", "item", "occurrences")


def profile_overlap(
    left_df: DataFrame, right_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Report join key overlap with `left_df` and fan-out for each right-side DataFrame.

    Each input has a single key column. Rows with a null key are ignored.
    """
    sides = {
        name: side.select(null_if_empty(col(side.columns[0])).alias("key")).dropna()
        for name, side in {"_left": left_df, **right_dfs}.items()
    }
    in_left = col("_left") > 0

    def build_overlap_metrics(name: str) -> dict:
        row_count = col(name)
        left_keys = count_if(in_left)
        right_keys = count_if(row_count > 0)
        matched_keys = count_if(in_left & (row_count > 0))
        return {
            "right_table": name,
            "left_keys": left_keys,
            "right_keys": right_keys,
            "matched_keys": matched_keys,
            "coverage_pct": try_divide(matched_keys * 100, left_keys),
            "fan_out": try_divide(F.sum(row_count), right_keys),
            "max_fan_out": F.max(when(row_count > 0, row_count)),
            "orphan_rows": total(row_count, ~in_left),
        }

    return summary_rows(
        count_keys_by_side(sides), map(build_overlap_metrics, right_dfs)
    )
