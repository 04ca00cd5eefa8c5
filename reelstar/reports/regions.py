"""Reports on title releases by region and language."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, try_divide

from reelstar.functions.cleansing import null_if_unknown
from reelstar.operators.frames import union_all
from reelstar.operators.joins import lookup
from reelstar.plans.catalogue import CODE_KINDS, open_catalogue
from reelstar.plans.recipes import TITLE_LOOKUP
from reelstar.reports.filters import filter_by_values


def title_regions_languages(
    spark: SparkSession, location: str, tconst: str | None = None
) -> DataFrame:
    """Count alternate titles per known region and language code, for one or all titles."""
    catalogue = open_catalogue(spark, location, rejoins=[TITLE_LOOKUP])
    code_cols = [col(f"{kind}_code").alias(kind) for kind in CODE_KINDS]
    counts = (
        catalogue.akas(*CODE_KINDS)
        .unpivot("title_key", code_cols, "code_kind", "code")
        .dropna(subset="code")
        .groupBy("title_key", "code_kind", "code")
        .agg(count("*").alias("aka_rows"))
    )
    descriptions = union_all(
        catalogue.codes(kind)
        .select(lit(kind), "*")
        .toDF("code_kind", "code", "description")
        for kind in CODE_KINDS
    )
    counts_with_titles = lookup(
        counts, filter_by_values(catalogue.titles, tconst=tconst), "title_key"
    )
    return lookup(counts_with_titles, descriptions, ["code_kind", "code"]).select(
        "tconst", "primary_title", "code_kind", "code", "description", "aka_rows"
    )


def regional_releases(spark: SparkSession, location: str) -> DataFrame:
    """Count alternate-title rows, distinct titles and distinct names for each known region."""
    catalogue = open_catalogue(spark, location)
    counts = (
        catalogue.akas("region")
        .dropna(subset="region_code")
        .groupBy("region_code")
        .agg(
            count("*").alias("aka_rows"),
            count_distinct("title_key").alias("titles"),
            count_distinct(null_if_unknown("akas_title")).alias("distinct_names"),
        )
    )
    return catalogue.codes("region").join(counts, "region_code", "left").fillna(0)


def language_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Return the count and share of all titles with an alternate title in each known language."""
    catalogue = open_catalogue(spark, location)
    counts = (
        catalogue.akas("language")
        .dropna(subset="language_code")
        .groupBy("language_code")
        .agg(count_distinct("title_key").alias("titles"))
    )
    languages = (
        catalogue.codes("language").join(counts, "language_code", "left").fillna(0)
    )
    return languages.withColumn("coverage", try_divide("titles", catalogue.title_count))
