"""Silver layer: cleaned and typed rows at the source grain, plus a log of rejected rows.

Keys are never modified and rows are not deduplicated. Missing strings default to `Unknown`, years
and counts to -9999, and flags to 0; missing measures and positions become null.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    initcap,
    isnull,
    lit,
    lower,
    upper,
)

from reelstar.errors import DataQualityError
from reelstar.functions.cleansing import (
    flag_or_zero,
    integer_or_null,
    integer_or_sentinel,
    is_missing,
    null_if_unknown,
    number_or_null,
    strip_json_brackets,
    text_or_unknown,
)
from reelstar.functions.measures import float_to_double
from reelstar.operators.frames import literal_rows, measure
from reelstar.operators.layout import grouped
from reelstar.run import run_concurrently
from reelstar.session import stage_and_count
from reelstar.sources.lake import Lake, TableRecord
from reelstar.sources.tables import SOURCES, read_table

REJECT_LOG = "silver_reject_log"
REJECT_SCHEMA = (
    "pk_value string, source_table string, rejection_reason string, "
    "rejection_timestamp timestamp_ntz"
)

_word_case = partial(text_or_unknown, case=initcap)
_lower_case = partial(text_or_unknown, case=lower)
_upper_case = partial(text_or_unknown, case=upper)


@dataclass(frozen=True)
class CleaningSpec:
    """Validation and cleaning rules for one source table."""

    # A row is rejected with `reason` if any `required` column matches the `absent` predicate.
    required: tuple[str, ...]
    reason: str
    rules: dict[str, Callable[[Column], Column]]
    absent: Callable[[Column], Column] = isnull
    # Placeholder for a null key in the reject log.
    null_key_label: str | None = None
    # Clustering column: rows with the same value are stored together.
    stored_by: str | None = None
    # Aggregate metrics to record for the written table.
    spot_checks: Callable[[], dict[str, Column]] = dict

    @cached_property
    def rejected(self) -> Column:
        return reduce(or_, (self.absent(col(column)) for column in self.required))

    @cached_property
    def cleaned(self) -> dict[str, Column]:
        return {column: rule(col(column)) for column, rule in self.rules.items()}


def _rating_metrics() -> dict[str, Column]:
    rating = float_to_double(col("average_rating"))
    return {
        "min_rating": F.min(rating),
        "max_rating": F.max(rating),
        "mean_rating": avg(rating),
        "null_measures": count_if(isnull("average_rating") | isnull("num_votes")),
    }


def _code_case_metrics() -> dict[str, Column]:
    region = null_if_unknown("region_code")
    language = null_if_unknown("language_code")
    return {
        "regions_not_upper": count_if(region != upper(region)),
        "languages_not_lower": count_if(language != lower(language)),
    }


CLEANING_SPECS = {
    "name_basics": CleaningSpec(
        required=("nconst",),
        reason="null_primary_key_nconst",
        rules={
            "primary_name": _word_case,
            "birth_year": integer_or_sentinel,
            "death_year": integer_or_sentinel,
            "primary_profession": _lower_case,
            "known_for_titles": _lower_case,
        },
    ),
    "title_basics": CleaningSpec(
        required=("tconst",),
        reason="null_primary_key_tconst",
        rules={
            "title_type": _lower_case,
            "primary_title": _word_case,
            "original_title": _word_case,
            "is_adult": flag_or_zero,
            "start_year": integer_or_sentinel,
            "end_year": integer_or_sentinel,
            "runtime_minutes": integer_or_sentinel,
            "genres": text_or_unknown,
        },
    ),
    "title_akas": CleaningSpec(
        required=("title_id",),
        reason="null_primary_key_titleId",
        rules={
            "ordering": integer_or_null,
            "title": _word_case,
            "region_code": _upper_case,
            "language_code": _lower_case,
            "aka_types": _lower_case,
            "attributes": text_or_unknown,
            "is_original_title": flag_or_zero,
        },
        spot_checks=_code_case_metrics,
    ),
    "title_crew": CleaningSpec(
        required=("tconst",),
        reason="null_primary_key_tconst",
        rules={"directors": _lower_case, "writers": _lower_case},
    ),
    "title_episode": CleaningSpec(
        required=("tconst", "parent_tconst"),
        reason="null_tconst_or_parentTconst",
        rules={
            "season_number": integer_or_sentinel,
            "episode_number": integer_or_sentinel,
        },
        null_key_label="NULL_TCONST",
    ),
    "title_principals": CleaningSpec(
        required=("tconst", "nconst"),
        reason="null_tconst_or_nconst",
        rules={
            "ordering": partial(integer_or_null, kind="bigint"),
            "category": _lower_case,
            "job": partial(text_or_unknown, also=("null", "n/a")),
            "characters": partial(text_or_unknown, case=strip_json_brackets),
        },
        null_key_label="NULL_TCONST",
        stored_by="tconst",
    ),
    "title_ratings": CleaningSpec(
        required=("tconst",),
        reason="null_or_empty_tconst",
        rules={
            "average_rating": partial(number_or_null, kind="float"),
            "num_votes": integer_or_null,
        },
        absent=is_missing,
        null_key_label="NULL_TCONST",
        spot_checks=_rating_metrics,
    ),
}


@dataclass(frozen=True)
class SourceCounts:
    """Input and rejected row counts for one source."""

    rows_read: int
    rejected: int


def silver_table(source: str) -> str:
    return f"silver_{source}"


def clean(df: DataFrame, source: str) -> DataFrame:
    """Drop rows with missing keys and clean the rest. Columns without a rule are unchanged."""
    spec = CLEANING_SPECS[source]
    return df.filter(~spec.rejected).withColumns(spec.cleaned)


def rejects(df: DataFrame, source: str) -> DataFrame:
    """Return one reject log entry for each row that `clean` drops."""
    spec = CLEANING_SPECS[source]
    return df.filter(spec.rejected).select(
        coalesce(spec.required[0], lit(spec.null_key_label)).alias("pk_value"),
        lit(f"bronze_{source}").alias("source_table"),
        lit(spec.reason).alias("rejection_reason"),
    )


def log_rejects(lake: Lake, bronze: DataFrame, source: str) -> SourceCounts:
    """Append a source's rejected rows to the shared log. Idempotent when a run is restarted."""
    observation = Observation()
    observed_df = bronze.observe(observation, count("*").alias("rows"))
    rejects_df, rejected_count = stage_and_count(rejects(observed_df, source))
    if rejected_count:
        rejects_df = rejects_df.withColumn(
            "rejection_timestamp", lake.run.timestamp
        ).hint("rebalance")
        part_name = f"{lake.run.id}-{source}"
        lake.append(
            REJECT_LOG, part_name, rejects_df, lambda _: {"row_count": rejected_count}
        )
    return SourceCounts(observation.get["rows"], rejected_count)


def read_reject_log(lake: Lake) -> DataFrame:
    """Read the reject log entries from all runs."""
    return lake.read_parts(REJECT_LOG, like=literal_rows(lake.spark, [], REJECT_SCHEMA))


def write_silver_table(
    lake: Lake, bronze: DataFrame, source: str, counts: SourceCounts
) -> TableRecord:
    """Overwrite a Silver table, publishing it only if the row counts reconcile."""
    spec = CLEANING_SPECS[source]
    default_file = lit(SOURCES[source].file_name())
    silver_df = clean(bronze, source).select(
        *SOURCES[source].columns,
        (
            "source_file"
            if "source_file" in bronze.columns
            else default_file.alias("source_file")
        ),
    )
    if spec.stored_by:
        silver_df = grouped(silver_df, spec.stored_by)
    silver_df = silver_df.select(
        *SOURCES[source].columns,
        lake.run.timestamp.alias("ingestion_timestamp"),
        "source_file",
        lit(f"bronze_{source}").alias("source_table"),
        lit(lake.run.user).alias("loaded_by"),
    )

    def reconcile_row_counts(written_df: DataFrame) -> dict:
        metrics = measure(written_df, **spec.spot_checks())
        if metrics["row_count"] != counts.rows_read - counts.rejected:
            raise DataQualityError(
                f"{silver_table(source)} holds {metrics['row_count']} rows, but "
                f"{counts.rows_read} were read and {counts.rejected} rejected"
            )
        return metrics | {"rows_read": counts.rows_read, "rejected": counts.rejected}

    return lake.overwrite(silver_table(source), silver_df, reconcile_row_counts)


def _build(
    spark: SparkSession, data_dir: str, lake_dir: str | None, source: str
) -> DataFrame:
    lake = Lake(spark, lake_dir)
    bronze = read_table(spark, data_dir, source)
    write_silver_table(lake, bronze, source, log_rejects(lake, bronze, source))
    return lake.read(silver_table(source)).select(*SOURCES[source].columns)


def silver_name_basics(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the Silver table of people."""
    return _build(spark, data_dir, lake_dir, "name_basics")


def silver_title_basics(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the Silver table of titles."""
    return _build(spark, data_dir, lake_dir, "title_basics")


def silver_title_akas(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the Silver table of alternate titles, uppercasing regions and lowercasing languages."""
    return _build(spark, data_dir, lake_dir, "title_akas")


def silver_title_crew(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the Silver table of director and writer lists."""
    return _build(spark, data_dir, lake_dir, "title_crew")


def silver_title_episode(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the Silver table that maps episodes to their series."""
    return _build(spark, data_dir, lake_dir, "title_episode")


def silver_title_principals(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the Silver table of credits, clustered by title."""
    return _build(spark, data_dir, lake_dir, "title_principals")


def silver_title_ratings(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the Silver table of ratings. Only this source rejects missing-value markers as keys."""
    return _build(spark, data_dir, lake_dir, "title_ratings")


def silver_reject_log(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Log the rejected rows from all seven sources and return the full reject log."""
    lake = Lake(spark, lake_dir)
    run_concurrently(
        spark,
        SOURCES,
        lambda source: log_rejects(lake, read_table(spark, data_dir, source), source),
    )
    return read_reject_log(lake).drop("rejection_timestamp")
