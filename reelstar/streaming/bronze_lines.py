"""Ingest refresh snapshot lines into the Bronze layer as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from reelstar.operators.frames import literal_rows, union_all
from reelstar.plans.bronze import (
    HEADERS_TABLE,
    LINE_TABLES,
    QUARANTINE_TABLE,
    ingest_lines,
)
from reelstar.sources.lake import Lake
from reelstar.sources.tables import SCHEMAS, table_path
from reelstar.streaming.feeds import (
    batch_part_name,
    process_available_batches,
    open_stream,
)


def ingest_line_stream(lake: Lake, lines_df: DataFrame) -> None:
    """Append each streamed line exactly once to its Bronze table or the quarantine table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_lines(lake, batch_df, batch_part_name(batch_id))

    process_available_batches(lake, "bronze_lines", lines_df, process_batch)


def summarize_ingested_lines(lake: Lake) -> DataFrame:
    """Return file and line counts per source file and snapshot, with a breakdown by status."""
    empty_df = literal_rows(lake.spark, [], SCHEMAS["refresh_lines"])
    group_columns = ["source_file", "snapshot_at"]
    lines_df = union_all(
        lake.read_parts(table, empty_df).select(
            *group_columns, "file_id", lit(table).alias("table")
        )
        for table in LINE_TABLES
    )
    table = col("table")
    return lines_df.groupBy(*group_columns).agg(
        count_distinct("file_id").alias("file_count"),
        count("*").alias("line_count"),
        count_if(table == HEADERS_TABLE).alias("header_lines"),
        count_if(~table.isin(HEADERS_TABLE, QUARANTINE_TABLE)).alias("accepted_lines"),
        count_if(table == QUARANTINE_TABLE).alias("quarantined_lines"),
    )


def stream_bronze_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest snapshot lines received since the last run and return cumulative counts."""
    lake = Lake(spark, lake_dir)
    ingest_line_stream(
        lake, open_stream(spark, table_path(data_dir, "refresh_lines"), "refresh_lines")
    )
    return summarize_ingested_lines(lake)
