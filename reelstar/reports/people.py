"""Reports on people: professions, title counts and collaborations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    lit,
    size,
    sort_array,
    when,
)

from reelstar.functions.cleansing import null_if_missing_number
from reelstar.functions.measures import float_to_double, exact_mean
from reelstar.operators.joins import lookup
from reelstar.operators.pairs import find_recurring_pairs
from reelstar.operators.ranking import top_k
from reelstar.operators.sizing import repartition_by_keys
from reelstar.plans.catalogue import Catalogue, open_catalogue
from reelstar.plans.recipes import PERSON_LOOKUP, TITLE_LOOKUP
from reelstar.reports.filters import (
    filter_acting_credits,
    filter_by_values,
    filter_rated,
)
from reelstar.session import stage


def person_professions(
    spark: SparkSession, location: str, nconst: str | None = None
) -> DataFrame:
    """Return distinct professions, labelled `primary` or `secondary`, for one or all people."""
    catalogue = open_catalogue(spark, location)
    standing = when(F.max("is_primary") == 1, "primary").otherwise("secondary")
    professions = catalogue.professions.groupBy("name_key", "profession").agg(
        standing.alias("standing")
    )
    return professions.join(
        filter_by_values(catalogue.people, nconst=nconst), "name_key"
    ).select("nconst", "primary_name", "profession", "standing")


def multi_profession_people(spark: SparkSession, location: str) -> DataFrame:
    """Return people with at least two distinct professions, and their sorted profession lists."""
    catalogue = open_catalogue(spark, location)
    profession_lists = (
        catalogue.professions.groupBy("name_key")
        .agg(sort_array(collect_set("profession")).alias("professions"))
        .filter(size("professions") > 1)
    )
    return profession_lists.join(catalogue.people, "name_key").select(
        "nconst",
        "primary_name",
        size("professions").alias("profession_count"),
        array_join("professions", ",").alias("professions"),
    )


def _top_people_per_group(
    catalogue: Catalogue,
    scores: DataFrame,
    group_col: str,
    rank_cols: list[str],
    k: int,
) -> DataFrame:
    order_by = [*map(desc, rank_cols), "nconst"]
    ranked = stage(
        top_k(
            scores.join(catalogue.person_ids, "name_key"), order_by, k, by=[group_col]
        )
    )
    # Unlike an inner join, a semi join is pushed down below the deduplication of people.
    names = catalogue.people.join(ranked, "nconst", "left_semi").select(
        "nconst", "primary_name"
    )
    metric_cols = scores.drop(group_col, "name_key").columns
    return ranked.join(names, "nconst").select(
        group_col, "place", "nconst", "primary_name", *metric_cols
    )


def crew_popularity(spark: SparkSession, location: str, k: int = 100) -> DataFrame:
    """Return the top `k` directors and top `k` writers by total votes across their titles."""
    catalogue = open_catalogue(spark, location, rejoins=[TITLE_LOOKUP, PERSON_LOOKUP])
    ratings = catalogue.ratings.join(catalogue.title_ids, "title_key")
    votes = ratings.select("title_key", "num_votes").dropna()
    scores = (
        lookup(catalogue.crew.distinct(), votes, "title_key")
        .groupBy("crew_role", "name_key")
        .agg(count("*").alias("voted_titles"), F.sum("num_votes").alias("total_votes"))
    )
    return _top_people_per_group(catalogue, scores, "crew_role", ["total_votes"], k)


def prolific_people(spark: SparkSession, location: str, k: int = 100) -> DataFrame:
    """Return the top `k` people per role (director, writer, actor) by distinct title count."""
    catalogue = open_catalogue(spark, location, rejoins=[PERSON_LOOKUP])
    crew = catalogue.crew.withColumnRenamed("crew_role", "credit_role")
    cast = filter_acting_credits(catalogue.credits).withColumn(
        "credit_role", lit("actor")
    )
    scores = (
        repartition_by_keys(
            crew.unionByName(cast.select(crew.columns)), "name_key", "title_key"
        )
        .groupBy("credit_role", "name_key")
        .agg(count_distinct("title_key").alias("titles"))
    )
    return _top_people_per_group(catalogue, scores, "credit_role", ["titles"], k)


def top_directors_by_genre(
    spark: SparkSession, location: str, min_titles: int = 3, k: int = 10
) -> DataFrame:
    """Return the top `k` directors per genre by mean rating over at least `min_titles` titles."""
    catalogue = open_catalogue(spark, location, rejoins=[TITLE_LOOKUP, PERSON_LOOKUP])
    director_titles = (
        filter_by_values(catalogue.crew, crew_role="director")
        .select("title_key", "name_key")
        .distinct()
    )
    rated_genres = catalogue.distinct_genres.join(
        filter_rated(catalogue.ratings), "title_key"
    )
    scores = (
        lookup(director_titles, rated_genres, "title_key")
        .groupBy("genre_name", "name_key")
        .agg(
            count("*").alias("rated_titles"),
            exact_mean(col("average_rating")).alias("mean_rating"),
        )
        .filter(col("rated_titles") >= min_titles)
    )
    return _top_people_per_group(
        catalogue, scores, "genre_name", ["mean_rating", "rated_titles"], k
    )


def director_actor_pairs(
    spark: SparkSession, location: str, min_titles: int = 3
) -> DataFrame:
    """Return summary metrics for director-actor pairs that share at least `min_titles` titles."""
    catalogue = open_catalogue(spark, location)
    collaborations = find_recurring_pairs(
        filter_by_values(catalogue.crew, crew_role="director").select(
            "title_key", "name_key"
        ),
        filter_acting_credits(catalogue.credits).select("title_key", "name_key"),
        min_titles,
    ).toDF("title_key", "director", "actor")
    title_details = catalogue.titles.join(
        catalogue.ratings, "title_key", "left"
    ).select(
        "title_key",
        float_to_double(col("average_rating")).alias("rating"),
        null_if_missing_number("release_year").alias("year"),
    )
    pairs = (
        lookup(
            collaborations.filter(col("director") != col("actor")),
            title_details,
            "title_key",
        )
        .groupBy("director", "actor")
        .agg(
            count("*").alias("shared_titles"),
            avg("rating").alias("mean_rating"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
        .filter(col("shared_titles") >= min_titles)
    )
    metric_cols = pairs.columns[2:]
    for role in ("director", "actor"):
        pairs = lookup(pairs, catalogue.person_ids.toDF(role, f"{role}_nconst"), role)
    return pairs.select("director_nconst", "actor_nconst", *metric_cols)
