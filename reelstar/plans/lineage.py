"""Row-level lineage: trace each title version, person and credit to its source file and line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from reelstar.functions.times import timestamp_literal
from reelstar.operators import history
from reelstar.operators.frames import measure, union_all
from reelstar.operators.joins import lookup, lookup_as_of
from reelstar.operators.keys import smallest_per_key
from reelstar.operators.sparse_joins import split_by_bloom_filter
from reelstar.plans import bronze, gold, incremental, silver
from reelstar.plans.model import STAR
from reelstar.plans.recipes import BUILD_SPECS, surviving_titles
from reelstar.run import Run, run_concurrently
from reelstar.session import stage
from reelstar.sources.lake import Lake
from reelstar.sources.tables import SOURCES, read_table

LINEAGE_TABLE = "gold_row_lineage"

# Tie-breaker for duplicate source lines: lineage points to the first in this sort order.
ARRIVAL_ORDER_COLUMNS = ("received_at", "file_id", "line_no")

# Columns used to match a Gold row to its cleaned source row.
SOURCE_SUPPLIED_COLUMNS = {
    "dim_title": ("tconst", *incremental.TITLE_HISTORY.values),
    "dim_name": ("nconst", "primary_name", "birth_year", "death_year"),
    "dim_principals": (
        *incremental.CREDIT_KEY_COLUMNS,
        *incremental.CREDIT_VALUE_COLUMNS,
    ),
}


def _with_modified_date(
    versions_df: DataFrame, initial_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Set `modified_date` to when each version was opened or last corrected, ignoring its closure."""
    incremental_df = stage(surviving_titles(source_df, "snapshot_at"))
    observations_df = union_all(
        [initial_df.join(incremental_df, "tconst", "left_semi"), incremental_df]
    )
    changes_df = history.classify_changes(observations_df, incremental.TITLE_HISTORY)
    changes_df = changes_df.filter(col("change") != history.UNCHANGED).select(
        "tconst", "snapshot_at"
    )
    closed_df = versions_df.filter(~col("is_current"))
    last_changes_df = (
        lookup_as_of(stage(changes_df), closed_df, "tconst", "snapshot_at")
        .groupBy("title_key")
        .agg(F.max("snapshot_at").alias("snapshot_at"))
    )
    updated_df = closed_df.join(last_changes_df, "title_key", "left")
    updated_df = updated_df.withColumn(
        "modified_date", coalesce("snapshot_at", "effective_date")
    )
    return union_all(
        [versions_df.filter("is_current"), stage(updated_df.drop("snapshot_at"))]
    )


def _read_initial_titles(lake: Lake, data_dir: str) -> DataFrame:
    """Read the initial load's rows for titles that may have a closed version."""
    closed_df = lake.read(gold.gold_table("dim_title")).filter(~col("is_current"))
    candidates_df, _ = split_by_bloom_filter(
        read_table(lake.spark, data_dir, "title_basics"), closed_df, ["tconst"]
    )
    return incremental.to_initial_observations(
        silver.clean(candidates_df, "title_basics")
    )


def trace_lineage(lake: Lake, table: str, initial_titles_df: DataFrame) -> DataFrame:
    """Match each row of a merged table to the first ingested line with its values and timestamp.

    `initial_titles_df` holds titles as of the initial load; only those with a closed version are
    needed. Most rows do not come from an incremental snapshot and skip the join.
    """
    gold_df = lake.read(gold.gold_table(table))
    source = BUILD_SPECS[table].source
    source_df = incremental.get_incremental_rows(
        lake, table, bronze.read_ingested_rows(lake, source)
    )
    if table == "dim_title":
        gold_df = _with_modified_date(gold_df, initial_titles_df, source_df)
        source_df = source_df.withColumnRenamed("start_year", "release_year")
    elif table == "dim_principals":
        source_df = incremental.filter_valid_credits(lake, source_df)

    join_keys = [*SOURCE_SUPPLIED_COLUMNS[table], "snapshot_at"]
    gold_df = gold_df.withColumnRenamed("modified_date", "snapshot_at")
    is_incremental = col("snapshot_at") > timestamp_literal(
        incremental.loaded_at(lake, table)
    )
    first_arrivals_df = smallest_per_key(
        source_df.select(*join_keys, *ARRIVAL_ORDER_COLUMNS), join_keys
    )
    lineage_df = lookup(
        gold_df.filter(is_incremental), first_arrivals_df, join_keys, "left"
    )
    return lineage_df.unionByName(
        gold_df.filter(~is_incremental), allowMissingColumns=True
    ).select(
        lit(gold.gold_table(table)).alias("table_name"),
        col(STAR[table].key).alias("row_key"),
        lit(SOURCES[source].file_name()).alias("source_file"),
        "snapshot_at",
        "file_id",
        "line_no",
        "received_at",
    )


def gold_row_lineage(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Merge titles, people and credits, and write each row's source file and line number.

    Rows from the initial load have that load's timestamp and no line number. A redelivered file
    never replaces its first delivery in the lineage.
    """
    lake = incremental.ensure_lake_tables(
        spark, data_dir, lake_dir, SOURCE_SUPPLIED_COLUMNS, run
    )
    lines = read_table(spark, data_dir, "refresh_lines")
    bronze.ingest_lines(lake, lines, Run.now().id)
    merge_fns = (
        incremental.merge_titles,
        incremental.upsert_people,
        incremental.upsert_credits,
    )
    run_concurrently(spark, merge_fns, lambda merge: merge(lake, lines))

    initial_titles_df = stage(_read_initial_titles(lake, data_dir))
    lineage_df = union_all(
        trace_lineage(lake, table, initial_titles_df)
        for table in SOURCE_SUPPLIED_COLUMNS
    )
    output_df = lineage_df.withColumns(gold.audit_columns(lake.run))
    lake.overwrite(
        LINEAGE_TABLE,
        output_df,
        measure,
        built_on=gold.builds(lake, SOURCE_SUPPLIED_COLUMNS),
    )
    return lake.read(LINEAGE_TABLE).select(lineage_df.columns)
