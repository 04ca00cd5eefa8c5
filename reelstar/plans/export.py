"""Export the star schema as plain Parquet directories."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, element_at, lit, split

from reelstar.functions.measures import total
from reelstar.operators.frames import literal_rows, union_all
from reelstar.operators.layout import partition_for_files
from reelstar.plans.gold import build_star, gold_table
from reelstar.plans.model import STAR
from reelstar.plans.status import require_finished_refresh
from reelstar.run import run_concurrently
from reelstar.sources.files import HadoopFiles
from reelstar.sources.lake import COMPRESSION, Lake

log = logging.getLogger(__name__)

# (row threshold, file count) pairs. A table that exceeds no threshold is exported as one file.
FILE_TIERS = ((50_000_000, 10), (10_000_000, 4), (1_000_000, 2))

MIB = 1024 * 1024


def get_file_count(
    row_count: int,
    tiers: Sequence[tuple[int, int]] = FILE_TIERS,
    max_rows_per_file: int | None = None,
) -> int:
    """Return the number of output files for a table with `row_count` rows."""
    tier_files = max(
        (files for threshold, files in tiers if row_count > threshold), default=1
    )
    return (
        max(tier_files, math.ceil(row_count / max_rows_per_file))
        if max_rows_per_file
        else tier_files
    )


def export_star(
    lake: Lake,
    export_dir: str,
    tiers: Sequence[tuple[int, int]] = FILE_TIERS,
    max_rows_per_file: int | None = None,
) -> None:
    """Export each star schema table in full to its own directory, overwriting existing output."""
    require_finished_refresh(lake)
    records = {table: lake.require(gold_table(table)) for table in STAR}

    def export_table(table: str) -> None:
        record = records[table]
        file_count = get_file_count(
            record.findings["row_count"], tiers, max_rows_per_file
        )
        df = partition_for_files(lake.load([record]), file_count, STAR[table].key)
        df.write.mode("overwrite").parquet(
            f"{export_dir}/{table}", compression=COMPRESSION
        )

    run_concurrently(lake.spark, STAR, export_table)


def export_manifest(
    spark: SparkSession, export_dir: str, tables: Iterable[str] = tuple(STAR)
) -> DataFrame:
    """Return each exported table's row count, file count and size, or zeros if it is missing."""
    tables = list(tables)
    existing_dirs = set(HadoopFiles(spark).children(export_dir))
    table_paths = [
        f"{export_dir}/{table}" for table in tables if table in existing_dirs
    ]
    if missing_tables := [table for table in tables if table not in existing_dirs]:
        log.warning("%s has no folder for %s", export_dir, ", ".join(missing_tables))

    schema = "table_name string, rows bigint, bytes bigint"
    stats_dfs = [
        literal_rows(spark, ({"table_name": table} for table in tables), schema)
    ]
    if table_paths:
        table_name = element_at(split("path", "/"), -2).alias("table_name")
        file_reader = spark.read.format("binaryFile").option(
            "pathGlobFilter", "*.parquet"
        )
        rows_per_file_df = (
            spark.read.schema("load_timestamp timestamp_ntz")
            .parquet(*table_paths)
            .groupBy(col("_metadata.file_path").alias("path"))
            .count()
        )
        stats_dfs += [
            file_reader.load(table_paths)
            .select(table_name, lit(None), "length")
            .toDF(*stats_dfs[0].columns),
            rows_per_file_df.select(table_name, "count", lit(None)).toDF(
                *stats_dfs[0].columns
            ),
        ]
    return (
        union_all(stats_dfs)
        .rollup("table_name")
        .agg(
            total(col("rows")).alias("row_count"),
            count("bytes").cast("int").alias("file_count"),
            (total(col("bytes")) / MIB).alias("size_mib"),
        )
        .fillna({"table_name": "TOTAL"})
    )


def gold_export(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    export_dir: str | None = None,
    max_rows_per_file: int | None = None,
) -> DataFrame:
    """Export the star schema, building any missing tables, and return the export manifest.

    By default a table has at most ten files, each written by one task. For tables with billions
    of rows, set `max_rows_per_file` to increase the file count and write parallelism.
    """
    lake = build_star(spark, data_dir, lake_dir, keep_stored=True)
    export_dir = export_dir or lake.path("export")
    export_star(lake, export_dir, max_rows_per_file=max_rows_per_file)
    return export_manifest(spark, export_dir)
