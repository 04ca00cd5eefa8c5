"""Classify and parse raw lines from the partial snapshots that follow the initial load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    octet_length,
    replace,
    substring_index,
    try_element_at,
    when,
)

from reelstar.functions.cleansing import null_if_empty
from reelstar.sources.delimited import source_columns, split_tsv_line
from reelstar.sources.tables import SOURCES

# Sources that receive refresh snapshots after the initial load.
REFRESHED_SOURCES = ("title_basics", "name_basics", "title_principals")

ACCEPTED = "accepted"
HEADER = "header"
LINEAGE_COLUMNS = ("file_id", "line_no", "source_file", "snapshot_at", "received_at")


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add `field_count` and `status` (accepted, header or a rejection reason) to each line."""
    sources = [SOURCES[name] for name in REFRESHED_SOURCES]
    field_counts_by_file = map_from_arrays(
        lit([source.file_name() for source in sources]),
        lit([len(source.columns) for source in sources]),
    )
    expected_count = try_element_at(field_counts_by_file, col("source_file"))
    line, tab = col("line_text"), "\t"
    field_count = octet_length(line) - octet_length(replace(line, lit(tab))) + 1
    status = (
        when(expected_count.isNull(), "unknown_source")
        .when(col("line_no") == 1, HEADER)
        .when(field_count != expected_count, "bad_field_count")
        .when(null_if_empty(substring_index(line, tab, 1)).isNull(), "null_key")
        .otherwise(ACCEPTED)
    )
    return lines_df.withColumns({"status": status, "field_count": field_count})


def parse_accepted_rows(lines_df: DataFrame, source_name: str) -> DataFrame:
    """Parse one source's accepted lines into its string columns plus the lineage columns."""
    source = SOURCES[source_name]
    source_df = lines_df.filter(col("source_file") == source.file_name())
    accepted_df = classify_lines(source_df).filter(col("status") == ACCEPTED)
    parsed_df = accepted_df.withColumn("fields", split_tsv_line(col("line_text")))
    return parsed_df.select(*source_columns(col("fields"), source), *LINEAGE_COLUMNS)


def get_header_lines(lines_df: DataFrame) -> DataFrame:
    """Return the header line of each file from a known source."""
    first_lines_df = classify_lines(lines_df.filter(col("line_no") == 1))
    return first_lines_df.filter(col("status") == HEADER).select(
        *LINEAGE_COLUMNS, "line_text"
    )


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return rejected lines with their raw text and the rejection reason in `status`."""
    rejected_df = classify_lines(lines_df).filter(~col("status").isin(ACCEPTED, HEADER))
    return rejected_df.select(*LINEAGE_COLUMNS, "line_text", "status")
