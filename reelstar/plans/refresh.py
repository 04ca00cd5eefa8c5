"""Full refresh: load one snapshot through Bronze, Silver and Gold, resumable at any table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import cache, partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelstar.errors import RefreshStopped
from reelstar.operators.frames import literal_rows
from reelstar.plans import bronze, gold, silver
from reelstar.plans.catalogue import StoredCatalogue
from reelstar.plans.model import STAR
from reelstar.plans.recipes import BUILD_SPECS
from reelstar.run import Run, run_concurrently
from reelstar.sources.lake import Lake, TableRecord
from reelstar.sources.tables import CODE_LISTS, SOURCES

# Tables that a refresh overwrites. The reject log is appended to, so it is handled separately.
LAYERS = {
    "bronze": [bronze.bronze_table(name) for name in SOURCES | CODE_LISTS],
    "silver": [silver.silver_table(name) for name in SOURCES],
    "gold": [gold.gold_table(name) for name in STAR],
}


class _Step(NamedTuple):
    """A refresh step, skipped if this run has completed `table`. `after` lists its dependencies."""

    table: str
    work: Callable[[], object]
    after: list[str]


def refresh(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run: Run | None = None,
    file_format: str = "parquet",
    stop_before: str | None = None,
) -> Lake:
    """Rebuild every table from its stored upstream layer as soon as its inputs are ready.

    Calling this again with the same run timestamp resumes that run and skips its completed tables.
    With `stop_before`, the other tables in that table's stage are completed and then
    `RefreshStopped` is raised.
    """
    if stop_before is not None and stop_before not in chain(*LAYERS.values()):
        raise ValueError(f"a refresh writes no table {stop_before!r}")
    lake = Lake(spark, lake_dir, run)
    attempts = [
        record.attempt
        for record in _get_completed_tables(lake).values()
        if record.run_id == lake.run.id
    ]
    lake = Lake(spark, lake.root, lake.run, attempt=max(attempts, default=0) + 1)

    steps: dict[str, _Step] = {}
    for stage_steps in _plan_stages(lake, input_dir, file_format):
        steps |= stage_steps
        if steps.pop(stop_before, None):
            break

    def run_step(name: str) -> None:
        table = steps[name].table
        if not (lake.holds(table) and lake.record(table).run_id == lake.run.id):
            steps[name].work()

    run_concurrently(spark, steps, run_step, after=lambda name: steps[name].after)
    if stop_before:
        raise RefreshStopped(f"stopped before {stop_before}")
    return lake


def _plan_stages(
    lake: Lake, input_dir: str, file_format: str
) -> Iterator[dict[str, _Step]]:
    """Yield each stage's steps by name: Bronze, Silver, dimensions, then the remaining tables."""
    catalogue = StoredCatalogue(lake)

    @cache
    def log_rejects(source: str) -> silver.SourceCounts:
        return silver.log_rejects(lake, catalogue.bronze(source), source)

    def build_silver(source: str) -> None:
        silver.write_silver_table(
            lake, catalogue.bronze(source), source, log_rejects(source)
        )

    def build_gold(table: str) -> None:
        gold.build_table(lake, table, catalogue.silver(BUILD_SPECS[table].source))

    yield {
        table: _Step(
            table, partial(bronze.land, lake, input_dir, name, file_format), []
        )
        for name, table in zip(SOURCES | CODE_LISTS, LAYERS["bronze"])
    }
    reject_steps, silver_steps = {}, {}
    for name, table in zip(SOURCES, LAYERS["silver"]):
        reject_step_name = f"{table} rejects"
        reject_steps[reject_step_name] = _Step(
            table, partial(log_rejects, name), [bronze.bronze_table(name)]
        )
        silver_steps[table] = _Step(
            table, partial(build_silver, name), [reject_step_name]
        )
    yield reject_steps | silver_steps
    for tables in gold.get_build_stages(STAR):
        yield {
            gold.gold_table(name): _Step(
                gold.gold_table(name),
                partial(build_gold, name),
                _get_input_tables(name),
            )
            for name in tables
        }


def _get_input_tables(table: str) -> list[str]:
    spec = BUILD_SPECS[table]
    source = (
        spec.source if spec.source in CODE_LISTS else silver.silver_table(spec.source)
    )
    return [
        source,
        *(gold.gold_table(dim_lookup.dimension) for dim_lookup in spec.lookups),
    ]


def _get_completed_tables(lake: Lake) -> dict[str, TableRecord]:
    records = {table: lake.record(table) for table in chain(*LAYERS.values())}
    return {table: record for table, record in records.items() if record}


def get_latest_run(lake: Lake) -> Run | None:
    """Return the latest refresh run that completed any table, based on the lake's metadata."""
    runs = (record.loaded_by for record in _get_completed_tables(lake).values())
    return max(runs, key=lambda run: run.at, default=None)


def build_inventory(lake: Lake) -> DataFrame:
    """List every table in a refreshed lake with its row count and the attempt that wrote it."""
    records = {
        (layer, table): [lake.require(table)]
        for layer in LAYERS
        for table in LAYERS[layer]
    }
    records["silver", silver.REJECT_LOG] = list(lake.parts(silver.REJECT_LOG).values())
    rows = (
        {
            "layer": layer,
            "table_name": table,
            "row_count": sum(part.findings["row_count"] for part in parts),
            "attempt": max(
                (p.attempt for p in parts if p.run_id == lake.run.id), default=1
            ),
        }
        for (layer, table), parts in records.items()
    )
    schema = "layer string, table_name string, row_count bigint, attempt int"
    return literal_rows(lake.spark, rows, schema)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run: Run | None = None,
    file_format: str = "parquet",
    namespace: str | None = None,
) -> DataFrame:
    """Rebuild the warehouse from a snapshot and list the stored tables.

    If `namespace` is given, register every lake table in it so that SQL can query them by name.
    """
    lake = refresh(spark, data_dir, lake_dir, run, file_format)
    if namespace:
        lake.register(namespace)
    return build_inventory(lake).drop("attempt")


def resume_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Resume the lake's latest refresh, and list which attempt completed each table."""
    run = get_latest_run(Lake(spark, lake_dir))
    return build_inventory(refresh(spark, data_dir, lake_dir, run, file_format))


def full_refresh_resume(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run: Run | None = None,
    stop_before: str = "silver_title_principals",
) -> DataFrame:
    """Simulate a recovery: stop a refresh, resume it, and list which attempt wrote each table."""
    root = Lake(spark, lake_dir).root
    with suppress(RefreshStopped):
        refresh(spark, data_dir, root, run, stop_before=stop_before)
    return resume_refresh(spark, data_dir, root)
