"""Bronze layer: raw source data stored as unmodified strings, with ingestion metadata."""

from __future__ import annotations

import logging
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnull,
    length,
    lit,
    when,
)

from reelstar.functions.cleansing import NULL_MARKER
from reelstar.functions.measures import verdict
from reelstar.operators.frames import literal_rows, measure, union_all, with_total_row
from reelstar.run import Run, run_concurrently
from reelstar.sources import delimited, refresh_lines
from reelstar.sources.lake import Lake, TableRecord
from reelstar.sources.ranged_parts import ValueRange
from reelstar.sources.tables import CODE_LISTS, SCHEMAS, SOURCES, Source, read_table

log = logging.getLogger(__name__)

FORMATS = ("parquet", "tsv", "csv")

# Target tables for refresh lines: one data table per source, plus quarantine and headers.
REFRESH_TABLES = {
    name: f"bronze_refresh_{name}" for name in refresh_lines.REFRESHED_SOURCES
}
QUARANTINE_TABLE = "bronze_refresh_quarantine"
HEADERS_TABLE = "bronze_refresh_headers"
LINE_TABLES = (*REFRESH_TABLES.values(), HEADERS_TABLE, QUARANTINE_TABLE)


def bronze_table(source: str) -> str:
    """Return the Bronze table name for a snapshot source. Code lists are not prefixed."""
    return source if source in CODE_LISTS else f"bronze_{source}"


def malformed_lines_table(source: str) -> str:
    """Return the name of the table for a source's TSV lines with the wrong field count."""
    return f"{bronze_table(source)}_misfits"


def land(
    lake: Lake, input_dir: str, name: str, file_format: str, count_cells: bool = False
) -> TableRecord:
    """Overwrite a Bronze table from its source file and reconcile source and stored row counts.

    Source rows are counted on read, before any filtering. TSV lines with the wrong field count are
    written unparsed to the source's malformed lines table, causing a count mismatch that is logged
    but does not fail the load. `count_cells` adds control totals over the stored values.
    """
    source = (SOURCES | CODE_LISTS)[name]
    is_tsv = file_format == "tsv" and name in SOURCES
    raw_df, file_name = _read_source_file(lake, input_dir, source, file_format, is_tsv)
    observation = Observation()
    df = raw_df.observe(observation, count("*").alias("source_rows"))
    if is_tsv:
        df = delimited.parse_tsv(df, source)
    if name in SOURCES:
        df = df.withColumns(
            {
                "ingestion_timestamp": lake.run.timestamp,
                "source_file": lit(file_name),
                "loaded_by": lit(lake.run.user),
            }
        )

    def collect_metrics(stored_df: DataFrame) -> dict:
        totals = _cell_totals(list(source.columns)) if count_cells else {}
        return observation.get | measure(stored_df, **totals)

    record = lake.overwrite(bronze_table(name), df, collect_metrics)
    has_mismatch = record.findings["source_rows"] != record.findings["row_count"]
    if has_mismatch:
        log.warning(
            "%s does not match %s: %s", bronze_table(name), file_name, record.findings
        )
    if is_tsv and (has_mismatch or lake.record(malformed_lines_table(name))):
        malformed_df = raw_df.filter(~delimited.has_all_fields(source))
        lake.overwrite(malformed_lines_table(name), malformed_df, measure)
    return record


def _read_source_file(
    lake: Lake, input_dir: str, source: Source, file_format: str, is_tsv: bool
) -> tuple[DataFrame, str]:
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be one of {FORMATS}, not {file_format!r}")
    if file_format == "parquet":
        return read_table(lake.spark, input_dir, source.name), f"{source.name}.parquet"
    file_name = source.file_name("tsv" if is_tsv else "csv")
    path = delimited.resolve_plain_or_gzip_path(lake.files, f"{input_dir}/{file_name}")
    reader = delimited.read_data_lines if is_tsv else delimited.read_csv
    return reader(lake.spark, path, source), path.rpartition("/")[2]


def _cell_totals(columns: list[str]) -> dict:
    char_counts = (coalesce(F.sum(length(column)), lit(0)) for column in columns)
    return {
        "null_cells": reduce(add, (count_if(isnull(column)) for column in columns)),
        "total_chars": reduce(add, char_counts),
    }


def ingest_snapshot(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run: Run | None = None,
    file_format: str = "tsv",
) -> DataFrame:
    """Ingest the seven snapshot files and return a reconciliation report with a totals row."""
    lake = Lake(spark, lake_dir, run)
    records = run_concurrently(
        spark,
        SOURCES,
        lambda name: land(lake, input_dir, name, file_format, count_cells=True),
    )
    report = literal_rows(
        spark,
        (
            {"table_name": bronze_table(name), **record.findings}
            for name, record in records.items()
        ),
        "table_name string, source_rows bigint, row_count bigint, null_cells bigint, "
        "total_chars bigint",
    ).withColumnRenamed("row_count", "bronze_rows")
    counts_match = col("source_rows") == col("bronze_rows")
    status = verdict(counts_match, "MATCH", "MISMATCH")
    return with_total_row(report, "table_name").withColumn("status", status)


def ingest_code_lists(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the region and language CSV files and return the stored entries."""
    lake = Lake(spark, lake_dir)
    run_concurrently(spark, CODE_LISTS, lambda name: land(lake, input_dir, name, "csv"))
    regions = lake.read("ref_region_codes")
    languages = lake.read("ref_language_codes").select("*", lit(None).cast("string"))
    return union_all(
        entries.select(lit(name), "*").toDF(
            "table_name", "code", "description", "is_historical"
        )
        for name, entries in {
            "ref_region_codes": regions,
            "ref_language_codes": languages,
        }.items()
    )


def route_lines(lines: DataFrame) -> dict[str, DataFrame]:
    """Split refresh lines by target table. Each line is routed to exactly one table."""
    accepted = {
        table: refresh_lines.parse_accepted_rows(lines, name)
        for name, table in REFRESH_TABLES.items()
    }
    return accepted | {
        HEADERS_TABLE: refresh_lines.get_header_lines(lines),
        QUARANTINE_TABLE: refresh_lines.get_rejected_lines(lines),
    }


def ingest_lines(lake: Lake, lines: DataFrame, part: str) -> None:
    """Append lines to the Bronze and quarantine tables as `part`, skipping any already ingested."""
    routes = route_lines(lines)
    file_id_range = ValueRange.of(lines, col("file_id"))
    if file_id_range is None:
        return

    def append_new_lines(table: str) -> None:
        df = routes[table]
        if parts := file_id_range.parts_in(lake, table):
            existing_df = lake.load(parts).filter(
                col("file_id").between(*file_id_range)
            )
            df = df.join(existing_df, ["file_id", "line_no"], "left_anti").select(
                df.columns
            )
            if df.isEmpty():
                return
        lake.append(table, file_id_range.part_name(part), df)

    run_concurrently(lake.spark, routes, append_new_lines)


def read_ingested_rows(lake: Lake, source: str) -> DataFrame:
    """Read all accepted refresh lines ingested for a source, parsed into its string columns."""
    empty_df = literal_rows(lake.spark, [], SCHEMAS["refresh_lines"])
    return lake.read_parts(
        REFRESH_TABLES[source], refresh_lines.parse_accepted_rows(empty_df, source)
    )


def bronze_ingest_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest refresh lines, quarantine rejected ones, and return the status of each line."""
    lake = Lake(spark, lake_dir)
    lines = read_table(spark, data_dir, "refresh_lines")
    ingest_lines(lake, lines, lake.run.id)
    accepted_text = when(col("status") == refresh_lines.ACCEPTED, col("line_text"))
    classified = refresh_lines.classify_lines(lines)
    non_null_fields = array_remove(array_remove("fields", ""), NULL_MARKER)
    return classified.withColumn(
        "fields", delimited.split_tsv_line(accepted_text)
    ).select(
        "file_id",
        "line_no",
        "source_file",
        "status",
        "field_count",
        get("fields", 0).alias("record_key"),
        (col("field_count") - array_size(non_null_fields)).alias("null_fields"),
    )
