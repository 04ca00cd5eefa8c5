"""Check the query plan properties that let the jobs scale to large and skewed data."""

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from reelstar.jobs import JOBS
from reelstar.operators.joins import lookup, lookup_salted
from reelstar.reports import people, titles
from tests.support import LARGE_DATA_SETTINGS, assert_rows, final_plan, settings

SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.mark.parametrize(
    "join",
    [
        lambda df, dim_df: lookup(df, dim_df, "key"),
        lambda df, dim_df: lookup(
            df, dim_df.withColumn("found", lit(1)), "key", "left"
        ),
        lambda df, dim_df: lookup(df, dim_df, "key", "left_semi")
        .groupBy("key")
        .max("payload"),
    ],
)
def test_lookup_uses_skew_join_against_aggregated_dimension(spark, join):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    df = spark.range(30_000, numPartitions=8).select(
        key, xxhash64("id").alias("payload")
    )
    dim_df = spark.range(2000).select((col("id") % 1000).alias("key")).distinct()
    with settings(spark, SKEW_JOIN_SETTINGS):
        assert "skew=true" in final_plan(join(df, dim_df))


def test_duplicate_rows_are_salted_in_every_lookup(spark):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
    df = spark.range(60_000, numPartitions=32).select(key.alias("a"), key.alias("b"))
    dimensions = {
        column: spark.range(900)
        .select("id", -col("id"))
        .toDF(column, f"minus_{column}")
        for column in df.columns
    }
    with settings(spark, LARGE_DATA_SETTINGS | {"spark.sql.adaptive.enabled": "false"}):
        salted_df = lookup_salted(df, dimensions, "left")
        partition_sizes = dict(
            salted_df.groupBy(spark_partition_id()).count().collect()
        )
        unsalted_df = df.join(dimensions["a"], "a", "left").join(
            dimensions["b"], "b", "left"
        )
        assert_rows(salted_df, unsalted_df.select(salted_df.columns))
    assert max(partition_sizes.values()) < 15_000


@pytest.mark.parametrize("name", ["titles_by_year"])
def test_snapshot_report_sorts_only_candidate_titles(
    spark, data_dir, definitions, name
):
    plan = JOBS[name](spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"WindowGroupLimit.*\n(.*Project.*\n)*.*Join LeftSemi", plan)
    with settings(spark, LARGE_DATA_SETTINGS):
        definitions.check(name, JOBS[name](spark, data_dir))


def test_title_categories_jobs_scans_credits_once(spark, data_dir):
    plan = (
        JOBS["title_categories_jobs"](spark, data_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert len(re.findall(r"Relation \[.*category", plan.toString())) == 1


def test_snapshot_report_prunes_unused_columns(spark, data_dir):
    plan = final_plan(titles.top_genres(spark, data_dir))
    assert plan.count("FileScan") == 1 and "struct<tconst:string,genres:string>" in plan


def test_top_k_applies_partial_limit_before_shuffle(spark, built_lake, monkeypatch):
    monkeypatch.setattr(people, "stage", lambda ranked_df: ranked_df)
    plan = final_plan(people.prolific_people(spark, built_lake.root))
    assert "row_number(), 100, Partial" in plan
