"""Reports on series, seasons and episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    last,
    struct,
    when,
)

from reelstar.functions.cleansing import MISSING_NUMBER, null_if_missing_number
from reelstar.functions.measures import float_to_double, correlation
from reelstar.operators.frames import summary_rows
from reelstar.operators.joins import lookup
from reelstar.plans.catalogue import open_catalogue
from reelstar.plans.recipes import SERIES_LOOKUP
from reelstar.reports.filters import filter_by_values, filter_rated


def episodes_per_season(
    spark: SparkSession, location: str, tconst: str | None = None
) -> DataFrame:
    """Count episodes per known season, including specials, for one or all series."""
    catalogue = open_catalogue(spark, location, rejoins=[SERIES_LOOKUP])
    seasons = (
        catalogue.episodes.filter(col("season_number") != MISSING_NUMBER)
        .groupBy("series_title_key", "season_number")
        .agg(count("*").alias("episode_count"))
    )
    series = filter_by_values(catalogue.titles, tconst=tconst).select(
        col("title_key").alias("series_title_key"),
        col("tconst").alias("series_tconst"),
        col("primary_title").alias("series_title"),
    )
    counts = lookup(seasons, series, "series_title_key").select(
        "series_tconst", "series_title", "season_number", "episode_count"
    )
    return counts if tconst is None else counts.orderBy("season_number")


def season_distribution(
    spark: SparkSession, location: str, seasons: int = 10
) -> DataFrame:
    """Count episodes across all series for each of the lowest `seasons` regular season numbers."""
    episodes = open_catalogue(spark, location).episodes.filter(col("season_number") > 0)
    counts = episodes.groupBy("season_number").agg(count("*").alias("episode_count"))
    return counts.orderBy("season_number").limit(seasons)


def series_rating_correlation(spark: SparkSession, location: str) -> DataFrame:
    """Correlate the episode and season counts of rated series with their ratings."""
    catalogue = open_catalogue(spark, location, rejoins=[SERIES_LOOKUP])
    counts = catalogue.episodes.groupBy("series_title_key").agg(
        count_distinct("title_key").alias("episode_count"),
        count_distinct(null_if_missing_number("season_number")).alias("season_count"),
    )
    ratings = filter_rated(catalogue.ratings).select(
        col("title_key").alias("series_title_key"),
        float_to_double(col("average_rating")).alias("rating"),
    )
    return summary_rows(
        counts.join(ratings, "series_title_key"),
        (
            {
                "measure": count_col,
                "series_count": count("*"),
                "correlation": correlation(col(count_col), col("rating")),
            }
            for count_col in ("episode_count", "season_count")
        ),
    )


def series_season_ratings(spark: SparkSession, location: str) -> DataFrame:
    """Return each regular season's mean rating, top episode and previous rated season's mean."""
    catalogue = open_catalogue(spark, location, rejoins=[SERIES_LOOKUP])
    season_keys = ["series_title_key", "season_number"]
    episodes = catalogue.episodes.filter(col("season_number") > 0).select(
        *season_keys, "title_key"
    )
    ratings = (
        filter_rated(catalogue.ratings)
        .join(catalogue.title_ids, "title_key")
        .select(
            "title_key",
            "tconst",
            float_to_double(col("average_rating")).alias("rating"),
        )
    )
    best_episode = F.min(when(isnotnull("rating"), struct(-col("rating"), "tconst")))
    season_stats = (
        lookup(episodes.distinct(), ratings, "title_key", "left")
        .groupBy(*season_keys)
        .agg(
            count("*").alias("episodes"),
            count("rating").alias("rated_episodes"),
            avg("rating").alias("mean_rating"),
            best_episode["tconst"].alias("best_episode"),
        )
    )
    prior_seasons_window = (
        Window.partitionBy("series_title_key")
        .orderBy("season_number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    series = catalogue.title_ids.toDF("series_title_key", "series_tconst")
    return season_stats.join(series, "series_title_key").select(
        "series_tconst",
        *season_stats.columns[1:],
        last("mean_rating", ignorenulls=True)
        .over(prior_seasons_window)
        .alias("previous_rating"),
    )
