"""I/O for the two snapshot file formats: raw TSV and quoted CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    get,
    lit,
    octet_length,
    replace,
    row_number,
    split,
)

from reelstar.functions.cleansing import null_if_empty
from reelstar.sources.files import HadoopFiles
from reelstar.sources.tables import Source

# CSV with a header row, quotes escaped by doubling, and whitespace preserved.
QUOTED_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def resolve_plain_or_gzip_path(files: HadoopFiles, path: str) -> str:
    """Return `path`, or its `.gz` variant if only that exists."""
    gzip_path = f"{path}.gz"
    return gzip_path if not files.exists(path) and files.exists(gzip_path) else path


def split_tsv_line(line: Column) -> Column:
    """Split a line on tabs, with no quote handling, unescaping or trimming."""
    return split(line, "\t")


def source_columns(fields: Column, source: Source) -> list[Column]:
    """Map `fields` to the source's columns; empty, missing and `\\N` fields become null."""
    return [
        null_if_empty(get(fields, index)).alias(name)
        for index, name in enumerate(source.columns)
    ]


def read_data_lines(spark: SparkSession, path: str, source: Source) -> DataFrame:
    """Read a raw snapshot file, or a directory of part files, as `line_text` without headers.

    Headers are detected by matching the source or warehouse column names, so a part file need not
    have one. At most one header is dropped per file; any other matching lines are kept as data.
    """
    lines = spark.read.text(path).select(
        col("value").alias("line_text"), "_metadata.file_path"
    )
    headers = ["\t".join(source.columns.values()), "\t".join(source.columns)]
    matches_header = col("line_text").isin(headers)
    source_header_first = col("line_text") != headers[0]
    header_rank = row_number().over(
        Window.partitionBy("file_path").orderBy(source_header_first)
    )
    header_like_data = (
        lines.filter(matches_header)
        .withColumn("nth", header_rank)
        .filter(col("nth") > 1)
    )
    return (
        lines.filter(~matches_header)
        .select("line_text")
        .union(header_like_data.select("line_text"))
    )


def has_all_fields(source: Source) -> Column:
    """Check whether `line_text` has exactly one field per source column."""
    line = col("line_text")
    tab_count = octet_length(line) - octet_length(replace(line, lit("\t")))
    return tab_count + 1 == len(source.columns)


def parse_tsv(lines: DataFrame, source: Source) -> DataFrame:
    """Parse TSV lines into string columns, dropping lines with the wrong field count.

    Lines are split manually because Spark's CSV reader skips rows whose fields are all blank.
    """
    valid_lines = lines.filter(has_all_fields(source))
    fields = valid_lines.select(split_tsv_line(col("line_text")).alias("fields"))
    return fields.select(*source_columns(col("fields"), source))


def read_csv(spark: SparkSession, path: str, source: Source) -> DataFrame:
    """Read a quoted CSV extract as string columns. Only empty fields become null."""
    return spark.read.schema(source.schema).options(**QUOTED_CSV_OPTIONS).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of quoted CSV files, each with a header."""
    df.write.mode("overwrite").options(**QUOTED_CSV_OPTIONS, emptyValue="").csv(path)
