"""Predict a title's primary genre from the words in its names and from its directors and writers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    concat_ws,
    explode,
    lit,
    lower,
    regexp_extract_all,
    xxhash64,
)

from reelstar.learning.examples import primary_genres, publish, with_split
from reelstar.learning.naive_bayes import classify
from reelstar.plans.catalogue import open_catalogue
from reelstar.plans.recipes import TITLE_LOOKUP
from reelstar.session import materialize
from reelstar.sources.lake import Lake

_WORD = r"[\p{L}\p{M}]+"


def accuracy(guess: Column, actual: Column) -> Column:
    return avg((guess == actual).cast("int"))


def genre_prediction(
    spark: SparkSession, location: str, lake_dir: str | None = None
) -> DataFrame:
    """Write a predicted genre for every title and record model and baseline test accuracy."""
    catalogue = open_catalogue(spark, location, rejoins=[TITLE_LOOKUP])
    names = lower(concat_ws(" ", "primary_title", "original_title")).alias("names")
    titles = catalogue.titles.join(primary_genres(catalogue), "title_key", "left")
    examples = materialize(
        with_split(titles.select("title_key", "tconst", "genre", names), col("genre"))
    )

    word = explode(array_distinct(regexp_extract_all("names", lit(_WORD), 0)))
    words = examples.withColumn("word", word).select("title_key", xxhash64("word"))
    crew = catalogue.crew.select(
        "title_key", xxhash64("crew_role", "name_key")
    ).distinct()
    features = words.union(crew).toDF("title_key", "feature")

    lake = Lake(spark, lake_dir or catalogue.lake_dir)
    return publish(lake, classify(examples, features, "title_key"), "genre", accuracy)
