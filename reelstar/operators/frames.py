"""Helpers for unioning, reshaping and aggregating DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, from_json, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def alias_columns(columns: Mapping[str, Any]) -> list[Column]:
    """Alias each expression or literal with its key in the mapping."""
    return [lit(column).alias(name) for name, column in columns.items()]


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or table metadata without starting a Python worker."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def summary_rows(df: DataFrame, rows: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Compute multiple rows of labels and aggregates in one pass over `df`, even if it is empty."""
    summary = df.agg(
        array(*(struct(*alias_columns(row)) for row in rows)).alias("rows")
    )
    return summary.select(inline("rows"))


def measure(df: DataFrame, **aggregates: Column) -> dict[str, Any]:
    """Collect the row count and any other aggregates to the driver, for job logic or metrics."""
    (row,) = df.agg(*alias_columns({"row_count": count("*"), **aggregates})).collect()
    return row.asDict()


def with_total_row(report: DataFrame, label_col: str) -> DataFrame:
    """Return one row per `label_col` value, plus a `TOTAL` row that sums all other columns."""
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in report.schema
        if field.name != label_col
    ]
    return report.rollup(label_col).agg(*sums).fillna({label_col: "TOTAL"})
