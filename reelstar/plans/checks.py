"""Data quality checks for a load.

Each check takes the location of a built lake, or of a source snapshot to validate it before it is
loaded.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from reelstar.errors import DataQualityError
from reelstar.functions.cleansing import MISSING_NUMBER, UNKNOWN
from reelstar.functions.lists import list_length
from reelstar.functions.measures import percentage, total, verdict
from reelstar.operators.constraints import (
    MAX_DIGITS,
    MAX_LENGTH,
    Rule,
    count_violations,
)
from reelstar.operators.frames import literal_rows, union_all, summary_rows
from reelstar.operators.integrity import row_counts
from reelstar.operators.joins import find_orphans, keep_known, lookup_salted
from reelstar.operators.keys import count_keys_by_side
from reelstar.operators.lists import explode_ordered
from reelstar.plans.catalogue import (
    CODE_KINDS,
    Catalogue,
    open_catalogue,
    with_canonical_code,
)
from reelstar.plans.model import AUDIT_FIELDS, PHASES, ROW_COUNT_BOUNDS, STAR
from reelstar.plans.recipes import BUILD_SPECS, get_filtering_lookups
from reelstar.plans.silver import CLEANING_SPECS, silver_table
from reelstar.run import Run, run_concurrently
from reelstar.sources.lake import Lake

# Silver columns in which missing values are replaced with a sentinel.
SENTINEL_COLUMNS = {
    "name_basics": (
        "primary_name",
        "birth_year",
        "death_year",
        "primary_profession",
        "known_for_titles",
    ),
    "title_basics": (
        "title_type",
        "primary_title",
        "original_title",
        "start_year",
        "end_year",
        "runtime_minutes",
        "genres",
    ),
    "title_crew": ("directors", "writers"),
    "title_episode": ("season_number", "episode_number"),
    "title_principals": ("category", "job", "characters"),
    "title_akas": ("title", "region_code", "language_code", "aka_types", "attributes"),
}

# Gold flags that pass through any source integer, and Gold columns that cleaning can leave null.
_SOURCE_FLAG_COLUMNS = ("is_adult", "is_original_title")
_NULL_PRESERVED_COLUMNS = ("ordering", "average_rating", "num_votes")

_ENTITY_DIMENSIONS = ("dim_title", "dim_name")
_TABLES_DROPPING_ORPHANS = [table for table in STAR if get_filtering_lookups(table)]


def check_row_bounds(
    spark: SparkSession,
    location: str,
    bounds: Mapping[str, tuple[int, int]] = ROW_COUNT_BOUNDS,
) -> DataFrame:
    """Check each Gold table's row count against its expected range. Raise if any table is empty."""
    catalogue = open_catalogue(spark, location)
    counts = dict(
        row_counts({table: catalogue.gold(table) for table in STAR}).collect()
    )
    if empty_tables := [table for table, count in counts.items() if count == 0]:
        raise DataQualityError(f"empty star tables: {', '.join(empty_tables)}")
    passed = {
        table: bounds[table][0] <= counts[table] <= bounds[table][1] for table in STAR
    }
    rows = (
        {
            "table_name": table,
            "phase": phase,
            "row_count": counts[table],
            "min_rows": bounds[table][0],
            "max_rows": bounds[table][1],
            "status": "PASS" if passed[table] else "FAIL",
            "phase_passed": all(passed[phase_table] for phase_table in tables),
        }
        for phase, tables in PHASES.items()
        for table in tables
    )
    schema = (
        "table_name string, phase int, row_count bigint, min_rows bigint, max_rows bigint, "
        "status string, phase_passed boolean"
    )
    return literal_rows(spark, rows, schema)


def check_row_conservation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile row counts per source: Silver rows plus rejected rows must equal Bronze rows."""
    catalogue = open_catalogue(spark, location)

    def count_rows_by_layer(source: str) -> DataFrame:
        bronze_counts_df = catalogue.bronze(source).agg(
            lit(source).alias("dataset"),
            F.count("*").alias("bronze_rows"),
            count_if(CLEANING_SPECS[source].rejected).alias("rejected_rows"),
        )
        silver_count_df = catalogue.silver(source).agg(F.count("*"))
        return bronze_counts_df.withColumn("silver_rows", silver_count_df.scalar())

    counts_df = union_all(map(count_rows_by_layer, CLEANING_SPECS))
    is_reconciled = col("bronze_rows") == col("rejected_rows") + col("silver_rows")
    return counts_df.withColumn("status", verdict(is_reconciled))


def check_lookup_orphans(spark: SparkSession, location: str) -> DataFrame:
    """Count the checked rows, orphan rows and orphan keys for each title or person lookup."""
    catalogue = open_catalogue(spark, location)
    candidate_dfs = {
        table: catalogue.candidates(table) for table in _TABLES_DROPPING_ORPHANS
    }

    def count_orphans(dimension: str) -> DataFrame:
        lookups = {
            f"{table}_{lookup.name}": (table, lookup)
            for table in candidate_dfs
            for lookup in get_filtering_lookups(table)
            if lookup.dimension == dimension
        }
        key_dfs = {
            side: candidate_dfs[table].select(lookup.column)
            for side, (table, lookup) in lookups.items()
        }
        is_orphan = col("members") == 0
        return summary_rows(
            count_keys_by_side({"members": catalogue.known(dimension), **key_dfs}),
            (
                {
                    "table_name": table,
                    "lookup": lookup.name,
                    "checked_rows": total(col(side)),
                    "orphan_rows": total(col(side), is_orphan),
                    "orphan_keys": count_if(is_orphan & (col(side) > 0)),
                }
                for side, (table, lookup) in lookups.items()
            ),
        )

    return union_all(map(count_orphans, _ENTITY_DIMENSIONS))


def check_known_for_titles(spark: SparkSession, location: str) -> DataFrame:
    """Find known-for titles missing from the catalogue and count the people referencing each."""
    catalogue = open_catalogue(spark, location)
    people_df = catalogue.silver("name_basics")
    known_for_df = explode_ordered(
        people_df, "nconst", "known_for_titles", "position", "tconst"
    )
    orphans_df = find_orphans(known_for_df, "tconst", catalogue.known("dim_title"))
    return orphans_df.groupBy("tconst").agg(count_distinct("nconst").alias("people"))


def dropped_row_report(
    spark: SparkSession,
    location: str,
    lake_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Write and return counts of rows dropped between Silver and Gold, by table, reason and key."""
    catalogue = open_catalogue(spark, location)
    lake = Lake(spark, lake_dir or catalogue.lake_dir, run)
    duplicate_dfs = (
        _find_duplicate_keys(catalogue, table) for table in _ENTITY_DIMENSIONS
    )
    orphans_df = union_all(
        _first_failed_lookups(catalogue, table) for table in _TABLES_DROPPING_ORPHANS
    )
    orphan_counts_df = orphans_df.groupBy(orphans_df.columns).agg(
        F.count("*").alias("dropped_rows")
    )
    report_df = union_all([*duplicate_dfs, orphan_counts_df])
    lake.overwrite(
        "dropped_row_report", report_df.withColumn("run_timestamp", lake.run.timestamp)
    )
    return lake.read("dropped_row_report").drop("run_timestamp")


def _find_duplicate_keys(catalogue: Catalogue, table: str) -> DataFrame:
    natural_key = STAR[table].natural_key
    key_counts_df = (
        catalogue.silver(BUILD_SPECS[table].source).groupBy(natural_key).count()
    )
    return key_counts_df.filter(col("count") > 1).select(
        lit(table).alias("table_name"),
        lit("duplicate_key").alias("reason"),
        col(natural_key).alias("key_value"),
        (col("count") - 1).alias("dropped_rows"),
    )


def _first_failed_lookups(catalogue: Catalogue, table: str) -> DataFrame:
    lookup_dfs, failures = {}, []
    for lookup in get_filtering_lookups(table):
        found_column = f"{lookup.name}_found"
        keys_df = catalogue.known(lookup.dimension).distinct().toDF(lookup.column)
        lookup_dfs[lookup.column] = keys_df.withColumn(found_column, lit(True))
        failure = struct(
            lit(f"unknown_{lookup.name}").alias("reason"),
            col(lookup.column).alias("key_value"),
        )
        failures.append(when(isnull(found_column), failure))
    joined_df = lookup_salted(catalogue.candidates(table), lookup_dfs, "left")
    failures_df = joined_df.select(coalesce(*failures).alias("failure")).dropna()
    return failures_df.select(lit(table).alias("table_name"), "failure.*")


def check_sentinel_rates(spark: SparkSession, location: str) -> DataFrame:
    """Report the count and percentage of sentinel values (-9999 or `Unknown`) per Silver column."""
    catalogue = open_catalogue(spark, location)

    def count_sentinels(source: str) -> DataFrame:
        silver_df = catalogue.silver(source)
        dtypes = dict(silver_df.dtypes)
        return summary_rows(
            silver_df,
            (
                {
                    "table_name": silver_table(source),
                    "column_name": column,
                    "total_rows": F.count("*"),
                    "sentinel_rows": count_if(
                        col(column)
                        == (UNKNOWN if dtypes[column] == "string" else MISSING_NUMBER)
                    ),
                }
                for column in SENTINEL_COLUMNS[source]
            ),
        )

    sentinel_pct = percentage(col("sentinel_rows"), col("total_rows"), 2)
    return union_all(map(count_sentinels, SENTINEL_COLUMNS)).withColumn(
        "sentinel_pct", sentinel_pct
    )


def check_code_match(
    spark: SparkSession, location: str, limit_pct: float = 50.0
) -> DataFrame:
    """Count the alternate titles whose region and language codes match the reference lists.

    A code kind is healthy if its unmatched percentage is below `limit_pct`.
    """
    catalogue = open_catalogue(spark, location)
    akas_df = keep_known(
        catalogue.silver("title_akas"), title_id=catalogue.known("dim_title")
    )
    pairs_df = akas_df.groupBy(*(f"{kind}_code" for kind in CODE_KINDS)).count()
    for kind in CODE_KINDS:
        pairs_df = with_canonical_code(
            pairs_df, catalogue.codes(kind), f"{kind}_code", f"listed_{kind}"
        )

    def build_match_metrics(kind: str) -> dict:
        row_count = col("count")
        is_unmatched = isnull(f"listed_{kind}")
        return {
            "code_kind": kind,
            "matched_rows": total(row_count, ~is_unmatched),
            "unknown_rows": total(row_count, is_unmatched),
            "unlisted_rows": total(
                row_count, is_unmatched & (col(f"{kind}_code") != UNKNOWN)
            ),
            "unknown_pct": percentage(
                total(row_count, is_unmatched), total(row_count), 1
            ),
        }

    report_df = summary_rows(pairs_df, map(build_match_metrics, CODE_KINDS))
    return report_df.withColumn("healthy", col("unknown_pct") < limit_pct)


def check_code_case(spark: SparkSession, location: str) -> DataFrame:
    """Count non-uppercase region codes and non-lowercase language codes in Silver."""
    akas_df = open_catalogue(spark, location).silver("title_akas")
    metrics = {"checked_rows": F.count("*")} | CLEANING_SPECS[
        "title_akas"
    ].spot_checks()
    return summary_rows(akas_df, [metrics])


def check_column_limits(spark: SparkSession, location: str) -> DataFrame:
    """Count warehouse constraint violations in Gold for each rule that source data can violate.

    Keys, dates and audit columns are generated by the pipeline, and every 32-bit integer fits in
    ten digits, so those constraints are left for the warehouse load to enforce.
    """
    catalogue = open_catalogue(spark, location)
    rules = {
        table: list(filter(_source_can_violate, spec.rules))
        for table, spec in STAR.items()
    }

    def count_table_violations(table: str) -> DataFrame:
        invalid_df = catalogue.gold_where(
            table, reduce(or_, (rule.broken for rule in rules[table]))
        )
        return count_violations(invalid_df, table, rules[table])

    return union_all(
        run_concurrently(
            spark, filter(rules.get, STAR), count_table_violations
        ).values()
    )


def _source_can_violate(rule: Rule) -> bool:
    if rule.name == MAX_LENGTH:
        return rule.column not in (field.name for field in AUDIT_FIELDS)
    if rule.name == MAX_DIGITS:
        return rule.column in _SOURCE_FLAG_COLUMNS
    return rule.column in _NULL_PRESERVED_COLUMNS


def crew_list_outliers(
    spark: SparkSession, location: str, max_directors: int = 50, max_writers: int = 100
) -> DataFrame:
    """Return crew rows whose director or writer count exceeds its outlier threshold."""
    crew_df = open_catalogue(spark, location).silver("title_crew")
    counts_df = crew_df.select(
        "tconst",
        list_length(col("directors")).alias("director_count"),
        list_length(col("writers")).alias("writer_count"),
    )
    return counts_df.withColumns(
        {
            "too_many_directors": col("director_count") > max_directors,
            "too_many_writers": col("writer_count") > max_writers,
        }
    ).filter(col("too_many_directors") | col("too_many_writers"))


def value_distributions(spark: SparkSession, location: str) -> DataFrame:
    """Return value counts for the columns that are profiled after a load."""
    catalogue = open_catalogue(spark, location)
    column_dfs = [
        catalogue.titles.select("title_type"),
        catalogue.credits.select("category"),
        catalogue.professions.select("is_primary"),
        catalogue.crew.select("crew_role"),
        catalogue.silver("title_akas").select("ordering"),
        catalogue.silver("title_akas").select("is_original_title"),
    ]

    def count_values(column_df: DataFrame) -> DataFrame:
        (column,) = column_df.columns
        counts_df = column_df.groupBy(column).count()
        return counts_df.select(lit(column), col(column).cast("string"), "count").toDF(
            "subject", "value_text", "row_count"
        )

    return union_all(map(count_values, column_dfs))
