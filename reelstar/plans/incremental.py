"""Incrementally update individual star tables from partial snapshots taken after the initial load.

Each job reads its table from the lake, building it from the initial snapshot if it is missing, and
applies the snapshots taken after that table was loaded. The new version is validated before it is
published, and nothing is written if nothing changes. Late-arriving title records (older than the
title's last recorded change) are ignored here; `streaming.title_history` backfills those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from reelstar.errors import DataQualityError
from reelstar.functions.times import timestamp_literal, seconds_text
from reelstar.operators import history
from reelstar.operators.frames import measure, alias_columns, union_all
from reelstar.operators.joins import lookup_as_of, lookup_salted
from reelstar.operators.keys import smallest_per_key
from reelstar.operators.sparse_joins import lookup_sparse
from reelstar.plans import bronze, gold, silver
from reelstar.plans.catalogue import StoredCatalogue
from reelstar.plans.list_bridges import LIST_BRIDGES, merge_lists
from reelstar.plans.model import AUDIT_FIELDS
from reelstar.plans.recipes import BUILD_SPECS, surviving_people, surviving_titles
from reelstar.plans.status import get_max_linked_key, require_finished_refresh
from reelstar.run import INITIAL_LOAD, Run, run_concurrently
from reelstar.session import stage, stage_and_count
from reelstar.sources.lake import TableInspector, Lake, TableRecord
from reelstar.sources.refresh_lines import parse_accepted_rows
from reelstar.sources.tables import read_table

TITLE_HISTORY = history.HistorySpec(
    natural_key="tconst",
    tracked=("title_type", "is_adult", "release_year", "runtime_minutes"),
    corrected=("primary_title", "original_title", "end_year"),
)

CREDIT_KEY_COLUMNS = ("title_key", "ordering")
CREDIT_VALUE_COLUMNS = ("name_key", "category", "job", "characters")


def loaded_at(lake: Lake, table: str) -> datetime:
    return lake.require(gold.gold_table(table)).loaded_by.at


def _filter_snapshots_after(df: DataFrame, since: datetime) -> DataFrame:
    return df.filter(col("snapshot_at") > timestamp_literal(since))


def get_incremental_rows(lake: Lake, table: str, accepted: DataFrame) -> DataFrame:
    """Clean and return the accepted source rows from snapshots taken after `table` was loaded."""
    return silver.clean(
        _filter_snapshots_after(accepted, loaded_at(lake, table)),
        BUILD_SPECS[table].source,
    )


def get_title_observations(
    lines: DataFrame, since: datetime = INITIAL_LOAD.at
) -> DataFrame:
    """Return one row per title in each snapshot taken after `since`."""
    parsed_df = parse_accepted_rows(
        _filter_snapshots_after(lines, since), "title_basics"
    )
    return surviving_titles(silver.clean(parsed_df, "title_basics"), "snapshot_at")


def read_initial_title_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the initial load's titles with the same schema as `get_title_observations`."""
    return to_initial_observations(
        gold.read_cleaned_source(spark, data_dir, "title_basics")
    )


def to_initial_observations(cleaned_df: DataFrame) -> DataFrame:
    """Convert cleaned titles from the initial load to the schema of `get_title_observations`."""
    titles_df = surviving_titles(cleaned_df)
    return titles_df.select(
        "tconst", INITIAL_LOAD.timestamp.alias("snapshot_at"), *titles_df.columns[1:]
    )


def _revise_if_changed(
    lake: Lake,
    table: str,
    transform: Callable[[DataFrame], DataFrame],
    inspector: TableInspector,
) -> TableRecord:
    existing_df = lake.read(table)
    updated_df = transform(existing_df)
    return (
        lake.require(table)
        if updated_df is existing_df
        else lake.revise(table, updated_df, inspector)
    )


def merge_titles(lake: Lake, lines: DataFrame) -> TableRecord:
    """Merge raw title lines into the dimension, keeping SCD Type 2 history for tracked columns.

    If the title-genre bridge exists, also ingest the lines into Bronze and update the bridge.
    """
    record = merge_title_rows(lake, parse_accepted_rows(lines, "title_basics"))
    if lake.holds(gold.gold_table("bridge_title_genre")):
        bronze.ingest_lines(lake, lines, Run.now().id)
        merge_ingested_lists(lake, "bridge_title_genre")
    return record


def merge_title_rows(lake: Lake, accepted: DataFrame) -> TableRecord:
    """Merge parsed title rows into the dimension without updating the genre bridge."""
    table = gold.gold_table("dim_title")
    audit_columns = gold.audit_columns(lake.run)
    observations_df = stage(
        surviving_titles(
            get_incremental_rows(lake, "dim_title", accepted), "snapshot_at"
        )
    )

    def merge(existing_df: DataFrame) -> DataFrame:
        return history.merge_history(
            existing_df, observations_df, TITLE_HISTORY, "title_key", audit_columns
        )

    def validate_history(merged_df: DataFrame) -> dict:
        affected_df = lookup_sparse(merged_df, observations_df, "tconst", "left_semi")
        if (
            invalid_count := history.flag_invalid_versions(affected_df, "tconst")
            .filter("is_faulty")
            .count()
        ):
            raise DataQualityError(
                f"the merge would leave {invalid_count} gaps or overlaps in {table}"
            )
        return measure(merged_df, closed_versions=count_if(~col("is_current")))

    return _revise_if_changed(lake, table, merge, validate_history)


def merge_ingested_lists(lake: Lake, bridge: str) -> None:
    """Merge all Bronze rows into the genre or profession bridge, so arrival order has no effect."""
    ingested_df = bronze.read_ingested_rows(lake, BUILD_SPECS[bridge].source)
    merge_lists(lake, bridge, get_incremental_rows(lake, bridge, ingested_df))


def upsert_people(lake: Lake, lines: DataFrame) -> TableRecord:
    """Update existing people with their latest values and insert new ones (SCD Type 1)."""
    return upsert_person_rows(lake, parse_accepted_rows(lines, "name_basics"))


def upsert_person_rows(lake: Lake, accepted: DataFrame) -> TableRecord:
    """Upsert already parsed rows into the person dimension. See `upsert_people`."""
    table = gold.gold_table("dim_name")
    audit_columns = gold.audit_columns(lake.run)
    observations_df = surviving_people(
        get_incremental_rows(lake, "dim_name", accepted), "snapshot_at"
    )

    def upsert(existing_df: DataFrame) -> DataFrame:
        return history.upsert(
            existing_df, observations_df, ["nconst"], "name_key", audit_columns
        )

    return _revise_if_changed(lake, table, upsert, measure)


def filter_valid_credits(lake: Lake, cleaned_df: DataFrame) -> DataFrame:
    """Return the credits with a non-null `ordering` and valid title and person foreign keys.

    Titles and people added since the credits' foreign keys were last resolved are not yet valid.
    """
    spec = BUILD_SPECS["dim_principals"]
    is_valid = isnotnull("ordering")
    for dim_lookup in spec.lookups:
        max_key = get_max_linked_key(lake, gold.gold_table(dim_lookup.dimension))
        is_valid &= col(dim_lookup.foreign_key) <= max_key
    return gold.resolve_foreign_keys(
        lake, spec.candidates(cleaned_df), spec.lookups
    ).filter(is_valid)


def upsert_credits(lake: Lake, lines: DataFrame) -> TableRecord:
    """Upsert credits by title and billing position, and count the lines dropped as invalid."""
    return upsert_credit_rows(lake, parse_accepted_rows(lines, "title_principals"))


def upsert_credit_rows(lake: Lake, accepted: DataFrame) -> TableRecord:
    """Upsert already parsed rows into the credits table. See `upsert_credits`."""
    table = gold.gold_table("dim_principals")
    accepted = _filter_snapshots_after(accepted, loaded_at(lake, "dim_principals"))
    valid_df, valid_count = stage_and_count(
        filter_valid_credits(lake, silver.clean(accepted, "title_principals")).select(
            *CREDIT_KEY_COLUMNS, "snapshot_at", *CREDIT_VALUE_COLUMNS
        )
    )
    observations_df = smallest_per_key(valid_df, [*CREDIT_KEY_COLUMNS, "snapshot_at"])
    drop_metrics = {"dropped_lines": accepted.count() - valid_count}

    def upsert(existing_df: DataFrame) -> DataFrame:
        audit_columns = gold.audit_columns(lake.run)
        return history.upsert(
            existing_df,
            observations_df,
            CREDIT_KEY_COLUMNS,
            "principal_key",
            audit_columns,
        )

    record = _revise_if_changed(
        lake, table, upsert, lambda df: measure(df) | drop_metrics
    )
    return replace(record, findings=record.findings | drop_metrics)


def ensure_lake_tables(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None,
    tables: Iterable[str],
    run: Run | None,
) -> Lake:
    """Return the target lake, building any missing `tables` from the initial snapshot."""
    lake = Lake(spark, lake_dir, run)
    require_finished_refresh(lake)
    if missing_tables := [
        table for table in tables if lake.record(gold.gold_table(table)) is None
    ]:
        gold.build_star(spark, data_dir, lake.root, missing_tables, keep_stored=True)
    return lake


def _read_formatted_table(lake: Lake, table: str, *date_columns: str) -> DataFrame:
    df = lake.read(gold.gold_table(table)).drop(*(field.name for field in AUDIT_FIELDS))
    return df.withColumns({name: seconds_text(name) for name in date_columns})


def title_history_merge(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Merge the incremental snapshots into the title dimension and return all title versions."""
    lake = ensure_lake_tables(spark, data_dir, lake_dir, ["dim_title"], run)
    merge_titles(lake, read_table(spark, data_dir, "refresh_lines"))
    versions_df = _read_formatted_table(
        lake, "dim_title", "effective_date", "end_date", "modified_date"
    )
    return versions_df.select(
        *versions_df.drop("created_date", "is_current").columns, "is_current"
    )


def name_upsert(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Upsert the incremental snapshots into the person dimension and return it."""
    lake = ensure_lake_tables(spark, data_dir, lake_dir, ["dim_name"], run)
    upsert_people(lake, read_table(spark, data_dir, "refresh_lines"))
    return _read_formatted_table(lake, "dim_name", "modified_date")


def credit_upsert(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Upsert the incremental snapshots into the credits table and return it."""
    lake = ensure_lake_tables(spark, data_dir, lake_dir, ["dim_principals"], run)
    upsert_credits(lake, read_table(spark, data_dir, "refresh_lines"))
    return _read_formatted_table(lake, "dim_principals", "modified_date")


def genre_profession_merge(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Incrementally merge titles, people, genres and professions, and return both bridges' rows.

    For a title, `owner_key` is the surrogate key of its current version.
    """
    lake = ensure_lake_tables(spark, data_dir, lake_dir, LIST_BRIDGES, run)
    lines = read_table(spark, data_dir, "refresh_lines")
    run_concurrently(
        spark, (merge_titles, upsert_people), lambda merge: merge(lake, lines)
    )
    merge_ingested_lists(lake, "bridge_profession")

    catalogue = StoredCatalogue(lake)
    null_int = lit(None).cast("int")
    current_df = catalogue.gold("dim_title").filter("is_current")
    titles_df = catalogue.title_ids.join(
        current_df.selectExpr("tconst", "title_key AS owner_key"), "tconst"
    )
    genres_df = lookup_salted(catalogue.genres, {"title_key": stage(titles_df)}).select(
        lit(gold.gold_table("bridge_title_genre")).alias("table_name"),
        col("tconst").alias("natural_key"),
        "owner_key",
        col("genre_name").alias("member"),
        "genre_order",
        null_int.alias("is_primary"),
    )
    professions_df = lookup_salted(
        catalogue.professions, {"name_key": catalogue.person_ids}
    ).select(
        lit(gold.gold_table("bridge_profession")),
        "nconst",
        "name_key",
        "profession",
        null_int,
        "is_primary",
    )
    return genres_df.union(professions_df)


def ratings_as_of_version(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Update title history, then as-of join each rating to the version valid at `recorded_at`."""
    lake = ensure_lake_tables(spark, data_dir, lake_dir, ["dim_title"], run)
    merge_titles(lake, read_table(spark, data_dir, "refresh_lines"))
    ratings_df = silver.clean(
        read_table(spark, data_dir, "rating_readings"), "title_ratings"
    )
    versions_df = lake.read(gold.gold_table("dim_title"))
    return lookup_as_of(ratings_df, versions_df, "tconst", "recorded_at").select(
        "tconst",
        "recorded_at",
        "average_rating",
        "num_votes",
        "title_key",
        *TITLE_HISTORY.tracked,
    )


def title_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, versioned, corrected and unchanged titles in each incremental snapshot."""
    incremental_df = get_title_observations(
        read_table(spark, data_dir, "refresh_lines")
    )
    observations_df = read_initial_title_observations(spark, data_dir).unionByName(
        incremental_df
    )
    changes_df = history.classify_changes(observations_df, TITLE_HISTORY)

    change_types = (
        history.NEW,
        history.VERSIONED,
        history.CORRECTED,
        history.UNCHANGED,
    )
    counts_by_type = {
        f"{change}_titles": count_if(col("change") == change) for change in change_types
    }
    is_versioned = col("change") == history.VERSIONED
    counts_by_column = {
        f"{label}_changes": count_if(is_versioned & history.has_changed(column))
        for label, column in zip(
            ("type", "adult", "year", "runtime"), TITLE_HISTORY.tracked
        )
    }
    return (
        changes_df.filter(col("snapshot_at") > INITIAL_LOAD.timestamp)
        .groupBy("snapshot_at")
        .agg(*alias_columns({"titles": count("*")} | counts_by_type | counts_by_column))
    )
