"""Reports on the cast and crew of each title and their roles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    flatten,
    posexplode,
    size,
    sort_array,
    theta_sketch_estimate,
    trim,
    when,
)

from reelstar.functions.cleansing import null_if_unknown
from reelstar.functions.lists import json_strings
from reelstar.functions.measures import distinct_sketch, merged_sketch
from reelstar.operators.joins import lookup, lookup_salted
from reelstar.operators.sizing import repartition_by_keys
from reelstar.plans.catalogue import open_catalogue
from reelstar.plans.recipes import PERSON_LOOKUP, TITLE_LOOKUP
from reelstar.reports.filters import filter_known_year, filter_by_values


def title_crew_listing(
    spark: SparkSession, location: str, tconst: str | None = None
) -> DataFrame:
    """List the directors and writers of all titles, or of one title sorted by role and name."""
    catalogue = open_catalogue(spark, location, rejoins=[TITLE_LOOKUP, PERSON_LOOKUP])
    titles_df = filter_by_values(catalogue.titles, tconst=tconst).select(
        "title_key", "tconst", "primary_title"
    )
    people_df = catalogue.people.select("name_key", "nconst", "primary_name")
    crew_df = lookup_salted(
        catalogue.crew, {"title_key": titles_df, "name_key": people_df}
    ).select("tconst", "primary_title", "crew_role", "nconst", "primary_name")
    return (
        crew_df
        if tconst is None
        else crew_df.orderBy("crew_role", "primary_name", "nconst")
    )


def title_categories_jobs(
    spark: SparkSession, location: str, tconst: str | None = None
) -> DataFrame:
    """Aggregate credits, people and distinct jobs by title and category, for one or all titles."""
    catalogue = open_catalogue(spark, location, rejoins=[TITLE_LOOKUP])
    categories_df = catalogue.credits.groupBy("title_key", "category").agg(
        count("*").alias("credits"),
        count_distinct("name_key").alias("people"),
        sort_array(collect_set(null_if_unknown("job"))).alias("jobs"),
    )
    return lookup(
        categories_df, filter_by_values(catalogue.title_ids, tconst=tconst), "title_key"
    ).select(
        "tconst",
        "category",
        "credits",
        "people",
        size("jobs").cast("bigint").alias("job_count"),
        when(size("jobs") > 0, array_join("jobs", "|")).alias("jobs"),
    )


def title_characters(
    spark: SparkSession, location: str, tconst: str | None = None
) -> DataFrame:
    """Return one row per character with its performer, for one or all titles.

    Reads the raw JSON arrays from Bronze because cleaning strips their brackets.
    """
    catalogue = open_catalogue(spark, location)
    credits_df = catalogue.bronze("title_principals").filter(
        col("characters").contains('"')
    )
    titles_df = filter_by_values(catalogue.titles, tconst=tconst).select(
        "tconst", "primary_title"
    )
    people_df = catalogue.people.select("nconst", "primary_name")
    characters = posexplode(json_strings(col("characters")))
    return (
        lookup_salted(credits_df, {"tconst": titles_df, "nconst": people_df})
        .select(
            *titles_df.columns,
            *people_df.columns,
            characters.alias("character_order", "character_name"),
        )
        .withColumn("character_name", trim("character_name"))
        .filter(col("character_name") != "")
    )


def crew_diversity(spark: SparkSession, location: str) -> DataFrame:
    """Count credits, distinct people and distinct known categories for each title with credits."""
    catalogue = open_catalogue(spark, location, rejoins=[TITLE_LOOKUP])
    group_keys = ["title_key", "name_key"]
    person_credits_df = (
        repartition_by_keys(catalogue.credits, *group_keys)
        .groupBy(group_keys)
        .agg(
            count("*").alias("credits"),
            collect_set(null_if_unknown("category")).alias("kinds"),
        )
    )
    categories = array_distinct(flatten(collect_set("kinds")))
    counts_df = person_credits_df.groupBy("title_key").agg(
        F.sum("credits").alias("credits"),
        count("name_key").alias("people"),
        size(categories).cast("bigint").alias("categories"),
    )
    return catalogue.titles.join(counts_df, "title_key").select(
        "tconst", "primary_title", "credits", "people", "categories"
    )


def genre_year_people_approx(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the distinct people credited per genre and year, per genre, per year and overall.

    Theta sketches are built once per genre and year. The totals, which have a null genre or year,
    merge those sketches to avoid double counting.
    """
    catalogue = open_catalogue(spark, location, rejoins=[TITLE_LOOKUP])
    group_keys = ["genre_name", "release_year"]
    title_genres_df = filter_known_year(catalogue.titles).join(
        catalogue.distinct_genres, "title_key"
    )
    return (
        lookup_salted(
            catalogue.credits,
            {"title_key": title_genres_df.select("title_key", *group_keys)},
        )
        .groupBy(*group_keys)
        .agg(distinct_sketch(col("name_key")).alias("people"))
        .cube(*group_keys)
        .agg(theta_sketch_estimate(merged_sketch(col("people"))).alias("approx_people"))
    )
