"""Serving views over the star schema for reporting tools, many limited to millisecond precision."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from reelstar.functions.times import microseconds_text
from reelstar.operators.constraints import Field
from reelstar.operators.frames import union_all
from reelstar.plans.gold import build_star, gold_table
from reelstar.plans.model import STAR
from reelstar.plans.status import require_finished_refresh
from reelstar.run import Run
from reelstar.sources.lake import Lake
from reelstar.sources.metastore import require_in_catalog

# An initial load with a sub-millisecond timestamp, so that the truncation is visible.
SUB_MILLISECOND_LOAD = Run(datetime(2024, 1, 1, microsecond=123_999))


def view_name(table: str) -> str:
    return f"v_{table}"


def _view_column_sql(field: Field) -> str:
    if field.kind != "timestamp_ntz":
        return field.name
    # Avoid `date_trunc`: it converts through the session time zone, which can have DST gaps.
    sub_millis = f"make_dt_interval(0, 0, 0, extract(SECOND FROM {field.name}) % 0.001)"
    return f"{field.name} - {sub_millis} AS {field.name}"


def publish_views(lake: Lake, namespace: str | None = None) -> str:
    """Create or replace one view per star schema table and return the views' namespace.

    The views stay up to date after later refreshes, merges and clustering of their tables.
    """
    require_finished_refresh(lake)
    for table in STAR:
        lake.require(gold_table(table))
    table_namespace = lake.register(namespace and f"{namespace}_tables")
    namespace = lake.create_namespace("serving", namespace)
    for table, spec in STAR.items():
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW {namespace}.{view_name(table)} AS "
            f"SELECT {', '.join(map(_view_column_sql, spec.fields))} FROM {table_namespace}.{gold_table(table)}"
        )
    require_in_catalog(lake.spark, "VIEWS", namespace, map(view_name, STAR))
    return namespace


def serving_views(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    namespace: str | None = None,
    run: Run = SUB_MILLISECOND_LOAD,
) -> DataFrame:
    """Build any missing tables, publish the views and return one summary row per view."""
    lake = build_star(spark, data_dir, lake_dir, run=run, keep_stored=True)
    namespace = publish_views(lake, namespace)
    loaded_at = microseconds_text(F.max("load_timestamp")).alias("loaded_at")
    return union_all(
        spark.table(f"{namespace}.{view_name(table)}").agg(
            lit(view_name(table)).alias("view_name"),
            count("*").alias("row_count"),
            F.max(spec.key).alias("highest_key"),
            loaded_at,
        )
        for table, spec in STAR.items()
    )


def register_lake(spark: SparkSession, lake_dir: str, namespace: str) -> DataFrame:
    """Make existing and future lake tables queryable by name in SQL, and list the existing ones."""
    Lake(spark, lake_dir).register(namespace)
    return spark.sql(f"SHOW TABLES IN {namespace}").select(
        col("tableName").alias("table_name")
    )
