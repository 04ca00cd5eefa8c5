"""Incremental refresh: ingest new snapshots into Bronze and apply them to the whole star schema.

Titles and people are merged first. Dimension lookups for credits, facts and bridges are then rerun
from the stored Silver tables, which resolves keys to current versions and recovers orphaned rows,
and all incremental lines in Bronze are applied. The result is therefore independent of how the
snapshots are batched across runs.

Reports and exports are blocked from the first write until all keys have been validated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from reelstar.errors import DataQualityError, StaleTableError
from reelstar.operators.frames import alias_columns, union_all
from reelstar.operators.integrity import check_integrity
from reelstar.plans import bronze, gold, incremental
from reelstar.plans.list_bridges import LIST_BRIDGES
from reelstar.plans.model import STAR
from reelstar.plans.recipes import BUILD_SPECS, TITLE_LOOKUP
from reelstar.plans.refresh import LAYERS, get_latest_run, refresh
from reelstar.plans.status import read_status, require_finished_refresh, write_status
from reelstar.run import INITIAL_LOAD, Run, run_concurrently
from reelstar.sources.lake import Lake
from reelstar.sources.tables import read_table

_, LINKED_TABLES = gold.get_build_stages(STAR)

_MERGE_FUNCTIONS = {
    "dim_title": incremental.merge_title_rows,
    "dim_name": incremental.upsert_person_rows,
}


def update_star(lake: Lake, lines_df: DataFrame) -> None:
    """Ingest and apply new lines. A fully refreshed star schema is unchanged if there are none."""
    bronze.ingest_lines(lake, lines_df, Run.now().id)
    ingested_count = _count_ingested_lines(lake)
    status = read_status(lake)
    if not ingested_count or (
        status and status.is_intact(lake) and status.covers(lake, ingested_count)
    ):
        return

    def update_table(table: str) -> None:
        if table in _MERGE_FUNCTIONS:
            _MERGE_FUNCTIONS[table](
                lake, bronze.read_ingested_rows(lake, BUILD_SPECS[table].source)
            )
            return
        # Person keys are stable, so the one bridge without a title key needs no new lookups.
        if TITLE_LOOKUP in BUILD_SPECS[table].lookups:
            gold.relink_table(lake, table)
        _apply_incremental_lines(lake, table)

    def get_dependencies(table: str) -> list[str]:
        return [lookup.dimension for lookup in BUILD_SPECS[table].lookups]

    write_status(lake, ingested_count, finished=False)
    run_concurrently(
        lake.spark,
        [*_MERGE_FUNCTIONS, *LINKED_TABLES],
        update_table,
        after=get_dependencies,
    )
    check_keys(lake)
    write_status(lake, ingested_count, finished=True)


def _count_ingested_lines(lake: Lake) -> int:
    ingested_dfs = (
        bronze.read_ingested_rows(lake, name).select("file_id")
        for name in bronze.REFRESH_TABLES
    )
    return union_all(ingested_dfs).count()


def _apply_incremental_lines(lake: Lake, table: str) -> None:
    if table in LIST_BRIDGES:
        incremental.merge_ingested_lists(lake, table)
    elif table == "dim_principals":
        incremental.upsert_credit_rows(
            lake, bronze.read_ingested_rows(lake, BUILD_SPECS[table].source)
        )


def check_keys(lake: Lake) -> None:
    """Raise on duplicate keys or orphaned foreign keys. Title keys must match current versions."""
    records = {table: lake.require(gold.gold_table(table)) for table in STAR}
    tables = {table: lake.load([record]) for table, record in records.items()}
    expected_counts = {
        table: record.findings["row_count"] for table, record in records.items()
    }
    tables["dim_title"] = tables["dim_title"].filter("is_current")
    expected_counts["dim_title"] -= records["dim_title"].findings["closed_versions"]
    if (
        failures := check_integrity(tables, STAR, expected_counts)
        .filter("status = 'FAIL'")
        .collect()
    ):
        raise DataQualityError(
            f"the star fails these checks: {[tuple(row) for row in failures]}"
        )


def build_updated_lake(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run: Run | None = None,
) -> Lake:
    """Apply the incremental snapshots in `data_dir`, after a full refresh if tables are missing."""
    lake = Lake(spark, lake_dir, run)
    if not all(map(lake.holds, LAYERS["silver"] + LAYERS["gold"])):
        refresh(spark, data_dir, lake.root, get_latest_run(lake) or INITIAL_LOAD)
    update_star(lake, read_table(spark, data_dir, "refresh_lines"))
    return lake


def _growth_metrics(lake: Lake, table: str) -> DataFrame:
    record = lake.require(gold.gold_table(table))
    later_version_rows = lit(None).cast("bigint")
    if "title_key" in STAR[table].columns:
        initial_max_key = lake.require(gold.gold_table("dim_title")).rows_at_load
        later_version_rows = count_if(col("title_key") > initial_max_key)
    metrics = {
        "table_name": gold.gold_table(table),
        "rows_before": lit(record.rows_at_load).cast("bigint"),
        "rows_after": count("*"),
        "later_version_rows": later_version_rows,
    }
    return lake.load([record]).agg(*alias_columns(metrics))


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run: Run | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Apply incremental snapshots to the star schema and return growth metrics for each table.

    `later_version_rows` counts rows whose title version was created after the full load. Every
    table is registered in `namespace` for SQL access. If the job is interrupted, rerun it.
    """
    lake = build_updated_lake(spark, data_dir, lake_dir, run)
    lake.register(namespace)
    return union_all(_growth_metrics(lake, table) for table in STAR)


def rebuild_table(
    spark: SparkSession, lake_dir: str, table: str, run: Run | None = None
) -> DataFrame:
    """Rebuild the credits table, a fact or a bridge from stored Silver and incremental lines.

    The dimensions are unchanged. If the job is interrupted, run `incremental_refresh` to recover.
    """
    if table not in LINKED_TABLES:
        raise ValueError(f"the table must be one of {', '.join(LINKED_TABLES)}")
    lake = Lake(spark, lake_dir, run)
    status = require_finished_refresh(lake)
    if status is None:
        gold.relink_table(lake, table)
        return _growth_metrics(lake, table)
    if not status.covers(lake, _count_ingested_lines(lake)):
        raise StaleTableError(
            f"{lake.root} holds later snapshots; run an incremental refresh"
        )
    write_status(lake, status.applied_lines, finished=False)
    gold.relink_table(lake, table)
    _apply_incremental_lines(lake, table)
    write_status(lake, status.applied_lines, finished=True)
    return _growth_metrics(lake, table)
