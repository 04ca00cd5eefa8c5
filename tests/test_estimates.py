"""Test sampling and sketch-based estimates against exact results."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from reelstar.operators import profiling, sampling
from reelstar.plans import profiles
from reelstar.reports.credits import genre_year_people_approx
from reelstar.reports.titles import title_quantiles_approx
from reelstar.sources.tables import read_table
from tests.support import (
    LARGE_DATA_SETTINGS,
    DuckDBReference,
    assert_rows,
    collect_sorted,
    settings,
    read_table_rows,
)


@pytest.fixture(scope="module")
def exact(medium_dir):
    return DuckDBReference(medium_dir)


def test_approx_distinct_counts_are_within_tolerance(spark, medium_dir, exact):
    columns = "dataset, column_name, total_rows - null_count, unique_count"
    estimates = collect_sorted(profiles.profile_distinct_approx(spark, medium_dir))
    exact_counts = collect_sorted(exact.rows("source_profile", columns))
    for estimate, expected in zip(estimates, exact_counts, strict=True):
        assert estimate[:3] == expected[:3]
        assert abs(estimate[3] - expected[3]) <= max(2, 0.05 * expected[3])


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates_and_order(spark):
    unique_df = spark.range(200_000, numPartitions=1).select(col("id").cast("string"))
    duplicated_df = unique_df.union(unique_df).repartition(7)
    baseline, with_duplicates = (
        profiling.estimate_cardinalities(df).first()
        for df in (unique_df, duplicated_df)
    )
    assert (
        baseline.approx_distinct
        == with_duplicates.approx_distinct
        == pytest.approx(200_000, rel=0.05)
    )


def test_sample_of_small_source_returns_all_rows(spark, data_dir):
    assert_rows(
        profiles.profile_sample(spark, data_dir),
        read_table_rows(data_dir, "title_principals"),
    )


def test_sample_has_exact_size_and_is_uniform_and_deterministic(spark, medium_dir):
    rows = read_table_rows(medium_dir, "title_principals")
    size = 20_000
    sample = collect_sorted(
        profiles.profile_sample(spark, medium_dir, threshold=1000, size=size)
    )

    assert len(sample) == size and Counter(sample) <= Counter(rows)
    sample_counts, source_counts = (
        Counter(row[3] for row in data) for data in (sample, rows)
    )
    for category, count in source_counts.items():
        assert sample_counts[category] / size == pytest.approx(
            count / len(rows), abs=0.01
        )

    shuffled_df = read_table(spark, medium_dir, "title_principals").repartition(
        5, "nconst"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert (
            collect_sorted(sampling.exact_sample(shuffled_df, size, seed=42)) == sample
        )
    assert collect_sorted(sampling.exact_sample(shuffled_df, size, seed=43)) != sample


def test_duplicate_rows_are_sampled_independently(spark, monkeypatch):
    df = spark.range(9000).select(when(col("id") % 3 > 0, col("id")).alias("id"))
    sample = collect_sorted(sampling.exact_sample(df, 3000, seed=1))
    assert sample.count((None,)) == pytest.approx(1000, abs=100)
    monkeypatch.setattr(sampling, "COPIES_PER_BLOCK", 128)
    assert collect_sorted(sampling.exact_sample(df, 3000, seed=1)) == sample
