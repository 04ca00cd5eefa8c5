"""Predict ratings as the global mean plus additive type, genre, series and director effects.

Each effect is the mean residual after the preceding effects, shrunk towards zero for small groups.
Effects are stored as tables, so the model scales to as many series and people as there are titles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from reelstar.functions.measures import float_to_double
from reelstar.learning.examples import with_genre_and_series, publish, with_split
from reelstar.operators.frames import measure
from reelstar.operators.joins import lookup
from reelstar.plans.catalogue import open_catalogue
from reelstar.plans.recipes import TITLE_LOOKUP
from reelstar.session import materialize, stage
from reelstar.sources.lake import Lake

MIN_RATING = 1.0
MAX_RATING = 10.0

ATTRIBUTES = ("title_type", "genre", "series")

# Regularization strength: the number of zero-residual pseudo-observations added to each group.
SHRINKAGE = 3


def _exact_sum(value: Column) -> Column:
    # Decimal sums are independent of row order, which keeps training deterministic.
    return F.sum(value.cast("decimal(8,6)")).cast("double")


def _clamp_rating(rating: Column) -> Column:
    too_low = rating < MIN_RATING
    too_high = rating > MAX_RATING
    return when(too_low, MIN_RATING).when(too_high, MAX_RATING).otherwise(rating)


def _estimate_effects(titles: DataFrame, attribute: str) -> DataFrame:
    residual_sum = _exact_sum(col("label") - col("predicted"))
    effect = (residual_sum / (count("*") + SHRINKAGE)).alias("effect")
    return stage(
        titles.dropna(subset=["label", attribute]).groupBy(attribute).agg(effect)
    )


def predict_ratings(titles: DataFrame, directors: DataFrame) -> DataFrame:
    """Add `predicted` and `baseline` to titles that have `title_key`, `label` and `ATTRIBUTES`.

    `directors` contains distinct (`title_key`, `name_key`) rows.
    """
    titles = materialize(titles.withColumn("label", _clamp_rating(col("label"))))
    train_stats = measure(
        titles, mean=try_divide(_exact_sum(col("label")), count("label"))
    )
    baseline = lit(train_stats["mean"] or (MIN_RATING + MAX_RATING) / 2)
    titles = titles.withColumns({"baseline": baseline, "predicted": baseline})

    adjusted = col("predicted") + zeroifnull("effect")
    for attribute in ATTRIBUTES:
        titles = lookup(titles, _estimate_effects(titles, attribute), attribute, "left")
        titles = titles.withColumn("predicted", adjusted).drop("effect")

    director_effects = _estimate_effects(
        lookup(directors, titles, "title_key"), "name_key"
    )
    title_effects = (
        lookup(directors, director_effects, "name_key", "left")
        .groupBy("title_key")
        .agg((_exact_sum(col("effect")) / count("*")).alias("effect"))
    )
    titles = titles.join(title_effects, "title_key", "left")
    return titles.withColumn("predicted", _clamp_rating(adjusted)).drop("effect")


def rmse(guess: Column, actual: Column) -> Column:
    return sqrt(avg(F.pow(guess - actual, 2)))


def rating_prediction(
    spark: SparkSession, location: str, lake_dir: str | None = None
) -> DataFrame:
    """Write a predicted rating for every title and record model and baseline test RMSE."""
    catalogue = open_catalogue(spark, location, rejoins=[TITLE_LOOKUP])
    titles = with_genre_and_series(catalogue).join(
        catalogue.ratings, "title_key", "left"
    )
    examples = with_split(
        titles.select("title_key", "tconst", "average_rating", *ATTRIBUTES),
        float_to_double(col("average_rating")),
    )
    directors = (
        catalogue.crew.filter(col("crew_role") == "director")
        .drop("crew_role")
        .distinct()
    )
    lake = Lake(spark, lake_dir or catalogue.lake_dir)
    return publish(lake, predict_ratings(examples, directors), "rating", rmse)
