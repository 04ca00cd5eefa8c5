"""Shared model features, train/test splitting and evaluation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, right, when

from reelstar.operators.frames import measure
from reelstar.plans.catalogue import Catalogue
from reelstar.sources.lake import Lake

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Labelled titles whose tconst ends in one of these digits are held out for testing (about 20%).
TEST_DIGITS = ("0", "5")

# An aggregate that scores predictions against actual values.
Metric = Callable[[Column, Column], Column]


def with_split(titles: DataFrame, actual: Column) -> DataFrame:
    """Add `actual`, `data_split` and `label` columns. `label` is set only for training rows.

    Models read `label` and never `actual`, so held-out values cannot leak into predictions.
    """
    held_out = right("tconst", lit(1)).isin(*TEST_DIGITS)
    split = when(actual.isNull(), UNLABELLED).when(held_out, TEST).otherwise(TRAIN)
    return titles.withColumns(
        {"actual": actual, "data_split": split, "label": when(~held_out, actual)}
    )


def publish(
    lake: Lake, predictions: DataFrame, target: str, metric: Metric
) -> DataFrame:
    """Write predictions, recording and logging the model and baseline `metric` on the test set.

    Return the predictions with the public column names `actual_<target>` and `predicted_<target>`.
    """

    def evaluate(df: DataFrame) -> dict:
        metric_exprs = {
            f"{name}_{metric.__name__}": metric(col(prediction_col), col("actual"))
            for name, prediction_col in (
                ("model", "predicted"),
                ("baseline", "baseline"),
            )
        }
        metrics = measure(df.filter(col("data_split") == TEST), **metric_exprs)
        return {"test_titles": metrics.pop("row_count"), **metrics}

    table = f"{target}_predictions"
    columns = ["tconst", "data_split", "actual", "predicted"]
    lake.overwrite(table, predictions.select(*columns, "baseline"), evaluate)
    renames = {"actual": f"actual_{target}", "predicted": f"predicted_{target}"}
    return lake.read(table).select(columns).withColumnsRenamed(renames)


def primary_genres(catalogue: Catalogue) -> DataFrame:
    """Return the first-listed `genre` for each title, breaking ties lexicographically."""
    primary = catalogue.genres.filter(col("genre_order") == 0)
    return primary.groupBy("title_key").agg(F.min("genre_name").alias("genre"))


def with_genre_and_series(catalogue: Catalogue) -> DataFrame:
    """Return all titles with a nullable primary `genre` and `series` (defaults to `title_key`)."""
    series = catalogue.episodes.groupBy("title_key").agg(
        F.min("series_title_key").alias("series")
    )
    return (
        catalogue.titles.join(primary_genres(catalogue), "title_key", "left")
        .join(series, "title_key", "left")
        .withColumn("series", coalesce("series", "title_key"))
    )
