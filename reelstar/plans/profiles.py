"""Profile a snapshot's source data before loading it."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit, map_from_arrays

from reelstar.operators import profiling
from reelstar.operators.frames import union_all, with_total_row
from reelstar.operators.sampling import exact_sample
from reelstar.run import Run
from reelstar.sources.lake import Lake
from reelstar.sources.tables import SOURCES, Source, read_table

_SOURCES_WITH_LIST_COLUMNS = [
    source for source in SOURCES.values() if source.list_columns
]
_SOURCES_WITH_NUMERIC_COLUMNS = [
    source for source in SOURCES.values() if source.numeric_columns
]

# Maps the title and person sources to the sources that reference them, with each one's join key.
JOINS = {
    "title_basics": {
        "title_ratings": "tconst",
        "title_episode": "tconst",
        "title_crew": "tconst",
        "title_principals": "tconst",
        "title_akas": "title_id",
    },
    "name_basics": {"title_principals": "nconst"},
}


def _profile_each_source(
    spark: SparkSession,
    data_dir: str,
    profile_fn: Callable[[DataFrame, Source], DataFrame],
    sources: Iterable[Source] = tuple(SOURCES.values()),
) -> DataFrame:
    def profile_source(source: Source) -> DataFrame:
        profile_df = profile_fn(read_table(spark, data_dir, source.name), source)
        return profile_df.select(lit(source.name).alias("dataset"), "*")

    return union_all(map(profile_source, sources))


def _column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile_each_source(
        spark, data_dir, lambda df, _: profiling.profile_columns(df)
    )


def source_profile(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Profile every source column, and write the profile and the row counts for reconciliation."""
    lake = Lake(spark, lake_dir, run)
    lake.overwrite("source_profile", _column_profiles(spark, data_dir).repartition(1))
    profile_df = lake.read("source_profile")
    file_names = map_from_arrays(
        lit(list(SOURCES)), lit([source.file_name() for source in SOURCES.values()])
    )
    counts_df = profile_df.select(
        "dataset",
        file_names[col("dataset")].alias("file"),
        col("total_rows").alias("row_count"),
        lake.run.timestamp.alias("profiled_at"),
    )
    lake.overwrite("source_row_counts", counts_df.distinct())
    return profile_df


def profile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts per source, plus totals, without reading column values."""

    def count_rows_and_columns(df: DataFrame, source: Source) -> DataFrame:
        column_count = lit(len(source.columns)).alias("column_count")
        return df.agg(count("*").alias("row_count"), column_count)

    return with_total_row(
        _profile_each_source(spark, data_dir, count_rows_and_columns), "dataset"
    )


def profile_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source columns with nulls, blanks or the literal "none", highest null rate first."""
    flagged_df = _column_profiles(spark, data_dir).filter("flagged")
    return flagged_df.select(
        "dataset", "column_name", "null_pct", "empty_string_count", "none_literal_count"
    ).orderBy(desc("null_pct"), "dataset", "column_name")


def profile_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every source column's cardinality, for snapshots too large to profile exactly."""
    return _profile_each_source(
        spark, data_dir, lambda df, _: profiling.estimate_cardinalities(df)
    )


def profile_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source's declared primary key for completeness and uniqueness."""
    return _profile_each_source(
        spark, data_dir, lambda df, source: profiling.profile_key(df, source.key)
    )


def profile_list_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the list lengths and distinct items of the comma-separated list columns."""
    return _profile_each_source(
        spark,
        data_dir,
        lambda df, source: profiling.profile_lists(df, source.list_columns),
        _SOURCES_WITH_LIST_COLUMNS,
    )


def profile_top_list_values(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the `k` most frequent items in each comma-separated list column."""
    return _profile_each_source(
        spark,
        data_dir,
        lambda df, source: profiling.top_list_items(df, source.list_columns, k),
        _SOURCES_WITH_LIST_COLUMNS,
    )


def profile_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which source columns, all read as strings, contain numeric values."""
    return _profile_each_source(
        spark, data_dir, lambda df, _: profiling.find_numeric_columns(df)
    )


def profile_example_values(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the first `k` non-missing values of every source column, ordered by primary key."""
    return _profile_each_source(
        spark, data_dir, lambda df, source: profiling.example_values(df, source.key, k)
    )


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns of each source."""
    return _profile_each_source(
        spark,
        data_dir,
        lambda df, source: profiling.correlate_columns(df, source.numeric_columns),
        _SOURCES_WITH_NUMERIC_COLUMNS,
    )


def profile_sample(
    spark: SparkSession,
    data_dir: str,
    source: str = "title_principals",
    threshold: int = 1_000_000,
    size: int = 500_000,
    seed: int = 42,
) -> DataFrame:
    """Take a reproducible uniform sample of `size` rows if the source exceeds `threshold` rows."""
    return exact_sample(read_table(spark, data_dir, source), size, seed, threshold)


def profile_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure key overlap and fan-out between the sources before joining them."""

    def profile_key_overlap(left_table: str) -> DataFrame:
        left_df = read_table(spark, data_dir, left_table).select(
            *SOURCES[left_table].key
        )
        right_dfs = {
            name: read_table(spark, data_dir, name).select(join_key)
            for name, join_key in JOINS[left_table].items()
        }
        return profiling.profile_overlap(left_df, right_dfs).select(
            lit(left_table).alias("left_table"), "*"
        )

    return union_all(map(profile_key_overlap, JOINS))
