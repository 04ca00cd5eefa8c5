"""Impute runtimes with the median of the most specific group that has enough known runtimes.

The median is robust to the few extreme runtime outliers. Spark computes it from counts per distinct
value, so a group's aggregation state is bounded by its number of distinct runtimes, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, median, when

from reelstar.learning.examples import with_genre_and_series, publish, with_split
from reelstar.operators.joins import lookup
from reelstar.plans.catalogue import open_catalogue
from reelstar.plans.recipes import TITLE_LOOKUP
from reelstar.session import materialize, stage
from reelstar.sources.lake import Lake

# Grouping keys from most to least specific, mapped to the minimum number of known runtimes needed.
GROUPS = {
    ("title_type", "series"): 1,
    ("title_type", "genre"): 5,
    ("title_type",): 1,
}

MIN_RUNTIME = 1.0


def predict_runtimes(titles: DataFrame) -> DataFrame:
    """Add `predicted` and `baseline` to titles that have `label` and the `GROUPS` key columns."""
    titles = materialize(titles)
    global_median = titles.agg(coalesce(median("label"), lit(MIN_RUNTIME))).scalar()
    predictions = titles.withColumn("predicted", lit(None).cast("double"))
    for group_cols, min_count in GROUPS.items():
        medians = stage(
            titles.dropna(subset="label")
            .groupBy(*group_cols)
            .agg(when(count("*") >= min_count, median("label")).alias("median"))
        )
        predictions = (
            lookup(predictions, medians, group_cols, "left")
            .withColumn("predicted", coalesce("predicted", "median"))
            .drop("median")
        )
    predictions = predictions.withColumn("baseline", global_median)
    return predictions.withColumn("predicted", coalesce("predicted", "baseline"))


def median_error(guess: Column, actual: Column) -> Column:
    return median(F.abs(guess - actual))


def runtime_imputation(
    spark: SparkSession, location: str, lake_dir: str | None = None
) -> DataFrame:
    """Write a predicted runtime for every title and record model and baseline test error."""
    catalogue = open_catalogue(spark, location, rejoins=[TITLE_LOOKUP])
    runtime = col("runtime_minutes")
    titles = with_genre_and_series(catalogue).select(
        "tconst", "title_type", "genre", "series", runtime
    )
    examples = with_split(titles, when(runtime > 0, runtime))
    lake = Lake(spark, lake_dir or catalogue.lake_dir)
    return publish(lake, predict_runtimes(examples), "runtime", median_error)
