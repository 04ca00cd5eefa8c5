"""Filters shared by several reports."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from reelstar.functions.cleansing import MISSING_NUMBER

ACTING_CATEGORIES = ("actor", "actress")


def filter_by_values(df: DataFrame, **values: Any) -> DataFrame:
    """Return rows whose columns equal the given values. Filters set to None are ignored."""
    for column, value in values.items():
        if value is not None:
            df = df.filter(col(column) == value)
    return df


def is_movie() -> Column:
    return col("title_type") == "movie"


def filter_movies(titles_df: DataFrame) -> DataFrame:
    return titles_df.filter(is_movie())


def filter_known_year(titles_df: DataFrame) -> DataFrame:
    """Return titles with a known release year."""
    return titles_df.filter(col("release_year") != MISSING_NUMBER)


def filter_rated(ratings_df: DataFrame, min_votes: int | None = None) -> DataFrame:
    """Return rows with a non-null rating and, if specified, at least `min_votes` votes."""
    ratings_df = ratings_df.filter(isnotnull("average_rating"))
    return (
        ratings_df
        if min_votes is None
        else ratings_df.filter(col("num_votes") >= min_votes)
    )


def filter_acting_credits(credits_df: DataFrame) -> DataFrame:
    return credits_df.filter(col("category").isin(*ACTING_CATEGORIES))
