"""Gold layer: build the star schema with dense surrogate keys independent of input order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    lower,
    when,
)

from reelstar.errors import DataQualityError
from reelstar.functions.cleansing import UNKNOWN
from reelstar.functions.measures import percentage
from reelstar.functions.times import OPEN_END, timestamp_literal, seconds_text
from reelstar.operators.frames import measure, alias_columns, union_all
from reelstar.operators.joins import lookup_salted
from reelstar.operators.keys import (
    assign_keys,
    assign_keys_by_owner,
    assign_keys_in_place,
)
from reelstar.operators.sizing import hot_keys, partitions_for
from reelstar.plans import silver
from reelstar.plans.model import (
    AUDIT_FIELDS,
    CODE_DIMENSIONS,
    FIXED_DIMENSIONS,
    ROW_COUNT_BOUNDS,
    STAR,
    UNKNOWN_KEY,
)
from reelstar.plans.recipes import PERSON_LOOKUP, BUILD_SPECS, Lookup
from reelstar.plans.status import get_max_linked_key
from reelstar.run import INITIAL_LOAD, Run, run_concurrently
from reelstar.sources.lake import TableInspector, Lake, TableRecord
from reelstar.sources.tables import CODE_LISTS, SOURCES, read_table

# Source file bytes per sort task. The rows take roughly 20 times as much space in memory.
SORTED_TASK_BYTES = 6 * 1024**2


def gold_table(table: str) -> str:
    return f"gold_{table}"


def audit_columns(run: Run) -> dict[str, Column]:
    """Return the audit columns added to every Gold row."""
    return {"loaded_by": lit(run.user), "load_timestamp": run.timestamp}


def get_build_stages(tables: Iterable[str]) -> list[list[str]]:
    """Split the tables and their dependencies into two stages of mutually independent tables."""
    tables = set(tables)
    required = tables | {
        lookup.dimension for table in tables for lookup in BUILD_SPECS[table].lookups
    }
    dimensions = [
        table for table in STAR if table in required and not BUILD_SPECS[table].lookups
    ]
    return [
        dimensions,
        [table for table in STAR if table in required and table not in dimensions],
    ]


def builds(lake: Lake, tables: Iterable[str]) -> dict[str, str]:
    """Return the given Gold tables' current build IDs, for a dependent table to record."""
    return {table: lake.require(table).build for table in map(gold_table, tables)}


def get_linked_titles(lake: Lake, record: TableRecord) -> DataFrame:
    """Return each title's current version with the surrogate key that facts and bridges reference.

    This is its key as of the last full or incremental refresh, or its first key if it was added
    later. The title dimension can therefore be merged on its own without breaking foreign keys.
    """
    versions_df = lake.load([record])
    key = col("title_key")
    if not record.findings["closed_versions"]:
        return versions_df
    current_df = versions_df.filter("is_current")
    max_linked_key = get_max_linked_key(lake, gold_table("dim_title"))
    if max_linked_key == record.findings["row_count"]:
        return current_df
    linked_key = coalesce(F.max(when(key <= max_linked_key, key)), F.min(key)).alias(
        "_linked"
    )
    previous_keys_df = (
        versions_df.filter(~col("is_current")).groupBy("tconst").agg(linked_key)
    )
    resolved_key = coalesce(when(key > max_linked_key, col("_linked")), key)
    linked_df = current_df.join(previous_keys_df, "tconst", "left").withColumn(
        "title_key", resolved_key
    )
    return linked_df.select(versions_df.columns)


def resolve_foreign_keys(
    lake: Lake, df: DataFrame, lookups: Sequence[Lookup]
) -> DataFrame:
    """Look up foreign keys in the stored dimensions, leaving unmatched keys null.

    Code lookups are case-insensitive and default to the unknown member, so they never yield null.
    """
    code_lookups = [lookup for lookup in lookups if lookup.dimension in CODE_DIMENSIONS]
    normalized_df = df.withColumns(
        {lookup.column: lower(lookup.column) for lookup in code_lookups}
    )
    joined_df = lookup_salted(
        normalized_df,
        {lookup.column: _read_dimension_keys(lake, lookup) for lookup in lookups},
        "left",
    )
    return joined_df.fillna(
        {lookup.foreign_key: UNKNOWN_KEY for lookup in code_lookups}
    )


def _read_dimension_keys(lake: Lake, lookup: Lookup) -> DataFrame:
    spec = STAR[lookup.dimension]
    record = lake.require(gold_table(lookup.dimension))
    dim_df = (
        get_linked_titles(lake, record)
        if lookup.dimension == "dim_title"
        else lake.load([record])
    )
    dim_df = dim_df.select(spec.natural_key, spec.key)
    if lookup.dimension in CODE_DIMENSIONS:
        dim_df = dim_df.groupBy(lower(spec.natural_key)).agg(F.min(spec.key))
    return dim_df.toDF(lookup.column, lookup.foreign_key)


def is_orphan(lookups: Sequence[Lookup]) -> Column:
    """Return a predicate that is true when any resolved foreign key is null."""
    return reduce(or_, (isnull(lookup.foreign_key) for lookup in lookups))


def build_table(lake: Lake, table: str, source_df: DataFrame) -> TableRecord:
    """Overwrite one Gold table from its cleaned source. Its dimensions must already exist."""
    upstream_builds = builds(
        lake, (lookup.dimension for lookup in BUILD_SPECS[table].lookups)
    )
    return lake.overwrite(
        gold_table(table),
        *_build_keyed_rows(lake, table, source_df, lake.run),
        upstream_builds,
    )


def relink_table(lake: Lake, table: str) -> TableRecord:
    """Rebuild a fact or bridge table from stored Silver data against the current dimensions.

    Rows keep their original load dates and get this run's audit columns. Credits and alternate
    titles also keep their `tconst` order, because their text columns are expensive to shuffle.
    """
    source_df = read_silver_source(lake, BUILD_SPECS[table].source)
    record = lake.require(gold_table(table))
    preserve_order = table in ("dim_principals", "bridge_akas")
    keyed_df, inspector = _build_keyed_rows(
        lake, table, source_df, record.loaded_by, preserve_order
    )
    return lake.revise(gold_table(table), keyed_df, inspector, renumbered=True)


def _build_resolved_rows(
    lake: Lake, table: str, source_df: DataFrame, preserve_order: bool
) -> DataFrame:
    """Add foreign and surrogate keys to candidate rows. Orphans are kept but cause no key gaps."""
    spec, build_spec = STAR[table], BUILD_SPECS[table]
    leading_key, *sort_columns = build_spec.key_order
    (owner_lookup,) = (
        lookup for lookup in build_spec.lookups if lookup.foreign_key == leading_key
    )
    candidates_df = build_spec.candidates(source_df)
    orphan_condition = is_orphan(build_spec.lookups)
    num_partitions = partitions_for(source_df, SORTED_TASK_BYTES)

    def resolve_and_project(
        lookups: Sequence[Lookup], *extra_columns: str
    ) -> DataFrame:
        joined_df = resolve_foreign_keys(lake, candidates_df, lookups)
        required_columns = {*spec.columns, *extra_columns, *sort_columns}
        return joined_df.select(
            *(column for column in joined_df.columns if column in required_columns)
        )

    # A dimension's surrogate keys follow natural key order until a merge adds new keys.
    dim_record = lake.require(gold_table(owner_lookup.dimension))
    if (
        preserve_order
        or dim_record.findings.get("row_count") == dim_record.rows_at_load
    ):
        if not hot_keys(candidates_df, [owner_lookup.column])[owner_lookup.column]:
            owner_keys_df = _read_dimension_keys(lake, owner_lookup)
            # Shuffling the credits' text columns costs more than shuffling the person keys.
            if table == "dim_principals":
                credits_df = resolve_and_project(
                    [], owner_lookup.column, PERSON_LOOKUP.column
                )
                person_keys_df = _read_dimension_keys(lake, PERSON_LOOKUP)
                return assign_keys_by_owner(
                    credits_df,
                    owner_keys_df,
                    sort_columns,
                    spec.key,
                    num_partitions,
                    orphan_condition,
                    person_keys_df,
                )
            partly_resolved_df = resolve_and_project(
                [lookup for lookup in build_spec.lookups if lookup != owner_lookup],
                owner_lookup.column,
            )
            return assign_keys_by_owner(
                partly_resolved_df,
                owner_keys_df,
                sort_columns,
                spec.key,
                num_partitions,
                skip=orphan_condition,
            )
    first_sort_column = owner_lookup.column if preserve_order else leading_key
    resolved_df = resolve_and_project(build_spec.lookups, first_sort_column)
    return assign_keys(
        resolved_df,
        [orphan_condition, first_sort_column, *sort_columns],
        spec.key,
        ranges=num_partitions,
    )


def _build_dimension_rows(
    table: str, source_df: DataFrame, metadata_columns: Iterable[str]
) -> DataFrame:
    """Assign surrogate keys for a table without lookups. `metadata_columns` are added later."""
    spec, build_spec = STAR[table], BUILD_SPECS[table]
    natural_key = spec.natural_key
    assign_keys_fn = assign_keys
    # Unless a key is heavily skewed, one range shuffle both sorts rows and co-locates duplicates.
    if table in ("dim_name", "dim_title") and not any(
        hot_keys(source_df, [natural_key]).values()
    ):
        num_partitions = partitions_for(source_df, SORTED_TASK_BYTES)
        source_df = source_df.repartitionByRange(num_partitions, natural_key)
        assign_keys_fn = assign_keys_in_place
    candidates_df = build_spec.candidates(source_df).drop(*metadata_columns)
    output_columns = [name for name in candidates_df.columns if name in spec.columns]
    return assign_keys_fn(
        candidates_df.select(output_columns), build_spec.key_order, spec.key
    )


def _build_keyed_rows(
    lake: Lake,
    table: str,
    source_df: DataFrame,
    load_run: Run,
    preserve_order: bool = False,
) -> tuple[DataFrame, TableInspector]:
    spec, build_spec = STAR[table], BUILD_SPECS[table]
    metadata_columns = audit_columns(lake.run) | _initial_load_dates(load_run)

    orphan_observation = Observation()
    if build_spec.lookups:
        # Drop orphans last so the write can count them without recomputing the joins.
        orphan_counts = {
            f"{lookup.name}_not_found": count_if(isnull(lookup.foreign_key))
            for lookup in build_spec.lookups
            if lookup.dimension not in CODE_DIMENSIONS
        }
        df = _build_resolved_rows(lake, table, source_df, preserve_order)
        df = df.observe(orphan_observation, *alias_columns(orphan_counts)).filter(
            ~is_orphan(build_spec.lookups)
        )
    else:
        df = _build_dimension_rows(table, source_df, metadata_columns)
    if table in CODE_DIMENSIONS:
        df = _with_unknown_member(df)

    def inspect(stored_df: DataFrame) -> dict:
        return inspect_table(table, stored_df) | (
            orphan_observation.get if build_spec.lookups else {}
        )

    return df.withColumns(metadata_columns).select(spec.columns), inspect


def _initial_load_dates(run: Run) -> dict[str, Column]:
    dates = dict.fromkeys(
        ("effective_date", "created_date", "modified_date"), run.timestamp
    )
    return dates | {"end_date": timestamp_literal(OPEN_END), "is_current": lit(True)}


def _with_unknown_member(codes_df: DataFrame) -> DataFrame:
    unknown_member = map(lit, (UNKNOWN_KEY, UNKNOWN, UNKNOWN))
    return codes_df.union(
        codes_df.sparkSession.range(1, numPartitions=1).select(*unknown_member)
    )


def inspect_table(table: str, stored_df: DataFrame) -> dict:
    """Compute data quality metrics for a stored Gold table.

    Raise only if the table is empty or is a code dimension without exactly one unknown member.
    """
    metrics = measure(stored_df, **_quality_metrics(table))
    if metrics["row_count"] == 0:
        raise DataQualityError(f"{gold_table(table)} is empty")
    if metrics.get("unknown_members", 1) != 1:
        raise DataQualityError(
            f"{gold_table(table)} must have exactly one unknown member"
        )
    min_rows, max_rows = ROW_COUNT_BOUNDS[table]
    within_bounds = min_rows <= metrics["row_count"] <= max_rows
    return metrics | {
        "min_rows": min_rows,
        "max_rows": max_rows,
        "within_bounds": within_bounds,
    }


def _quality_metrics(table: str) -> dict[str, Column]:
    spec = STAR[table]
    keys = [spec.key, spec.natural_key, *(field.name for field in spec.foreign_keys)]
    metrics = {"null_keys": count_if(reduce(or_, map(isnull, filter(None, keys))))}
    if table in CODE_DIMENSIONS:
        metrics["unknown_members"] = count_if(col(spec.key) == UNKNOWN_KEY)
    if table == "dim_name":
        metrics["repeated_keys"] = count("nconst") - count_distinct("nconst")
    if table == "dim_title":
        current_tconst = when(col("is_current"), col("tconst"))
        metrics["repeated_keys"] = count(current_tconst) - count_distinct(
            current_tconst
        )
        metrics["closed_versions"] = count_if(~col("is_current"))
    for field in spec.foreign_keys:
        if field.refers_to in CODE_DIMENSIONS:
            unknown_count = count_if(col(field.name) == UNKNOWN_KEY)
            metrics[f"unknown_{field.name}_pct"] = percentage(
                unknown_count, count("*"), 1
            )
    return metrics


def read_cleaned_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table and clean it on the fly for Gold. Code lists need no cleaning."""
    raw_df = read_table(spark, data_dir, name)
    return raw_df if name in CODE_LISTS else silver.clean(raw_df, name)


def read_silver_source(lake: Lake, name: str) -> DataFrame:
    """Read a source table for Gold from the lake's Silver layer."""
    return lake.read(name if name in CODE_LISTS else silver.silver_table(name))


def _has_silver_tables(lake: Lake) -> bool:
    return not set(map(silver.silver_table, SOURCES)).isdisjoint(
        lake.files.children(lake.root)
    )


def build_star(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    tables: Iterable[str] = tuple(STAR),
    run: Run = INITIAL_LOAD,
    keep_stored: bool = False,
) -> Lake:
    """Build the given star schema tables and any referenced dimensions missing from the lake.

    `data_dir` is either a directory of raw sources, which are cleaned on the fly, or a lake with
    Silver tables, which is then also the default target. With `keep_stored`, a table is built only
    if it is missing or its foreign keys are stale.
    """
    tables, source_lake = list(tables), Lake(spark, data_dir)
    from_silver = _has_silver_tables(source_lake)
    lake = Lake(spark, lake_dir or (data_dir if from_silver else None), run)

    def build_if_needed(table: str) -> None:
        if (keep_stored or table not in tables) and lake.holds(gold_table(table)):
            return
        name = BUILD_SPECS[table].source
        source_df = (
            read_silver_source(source_lake, name)
            if from_silver
            else read_cleaned_source(spark, data_dir, name)
        )
        build_table(lake, table, source_df)

    for stage in get_build_stages(tables):
        run_concurrently(spark, stage, build_if_needed)
    return lake


def _build(
    spark: SparkSession, data_dir: str, lake_dir: str | None, table: str
) -> DataFrame:
    stored_df = build_star(spark, data_dir, lake_dir, [table]).read(gold_table(table))
    return stored_df.drop(
        "created_date", "modified_date", *(field.name for field in AUDIT_FIELDS)
    )


def gold_fixed_dimensions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the genre, profession, crew role, region and language dimensions; list all members."""
    lake = build_star(spark, data_dir, lake_dir, FIXED_DIMENSIONS)

    def read_members(table: str) -> DataFrame:
        spec = STAR[table]
        description = (
            spec.columns[2] if table in CODE_DIMENSIONS else lit(None).cast("string")
        )
        dim_df = lake.read(gold_table(table))
        members_df = dim_df.select(lit(table), spec.key, spec.natural_key, description)
        return members_df.toDF("dimension", "member_key", "member", "description")

    return union_all(map(read_members, FIXED_DIMENSIONS))


def gold_dim_name(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the person dimension: one row per person, keyed in lexicographic `nconst` order."""
    return _build(spark, data_dir, lake_dir, "dim_name")


def gold_dim_title(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the initial, open SCD2 version of each title, keyed in lexicographic `tconst` order."""
    titles_df = _build(spark, data_dir, lake_dir, "dim_title")
    return titles_df.withColumns(
        {name: seconds_text(name) for name in ("effective_date", "end_date")}
    )


def gold_bridge_title_genre(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the title-genre bridge table, including each genre's position in the source list."""
    return _build(spark, data_dir, lake_dir, "bridge_title_genre")


def gold_bridge_profession(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the person-profession bridge table. The first profession listed is primary."""
    return _build(spark, data_dir, lake_dir, "bridge_profession")


def gold_bridge_title_crew(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the bridge table from titles to directors and writers, dropping orphan rows."""
    return _build(spark, data_dir, lake_dir, "bridge_title_crew")


def gold_bridge_akas(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the alternate title bridge without orphans. Unmatched regions/languages get -9999."""
    return _build(spark, data_dir, lake_dir, "bridge_akas")


def gold_dim_principals(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the principals dimension, dropping credits with an unmatched title or person."""
    return _build(spark, data_dir, lake_dir, "dim_principals")


def gold_fact_title_ratings(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the fact table of ratings and vote counts, dropping rows with an unmatched title."""
    return _build(spark, data_dir, lake_dir, "fact_title_ratings")


def gold_fact_episodes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the episode fact table, dropping rows with an unmatched episode or series title."""
    return _build(spark, data_dir, lake_dir, "fact_episodes")
