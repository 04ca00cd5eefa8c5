"""Reports on titles by genre, year, runtime and audience."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    get,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    when,
)

from reelstar.functions.cleansing import null_if_missing_number
from reelstar.operators.frames import union_all
from reelstar.operators.joins import keep_known
from reelstar.operators.ranking import top_k, with_share
from reelstar.plans.catalogue import (
    CODE_KINDS,
    Catalogue,
    StoredCatalogue,
    open_catalogue,
)
from reelstar.plans.recipes import SERIES_LOOKUP, TITLE_LOOKUP
from reelstar.plans.star_update import build_updated_lake
from reelstar.reports.filters import filter_known_year, filter_movies, filter_by_values
from reelstar.run import Run

# The relative rank error of the percentile sketch is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def title_genres(
    spark: SparkSession, location: str, tconst: str | None = None
) -> DataFrame:
    """Return distinct genres in source order, for one or all titles."""
    catalogue = open_catalogue(spark, location)
    ordered_genres = sort_array(collect_set(struct("genre_order", "genre_name")))[
        "genre_name"
    ]
    genre_lists = catalogue.genres.groupBy("title_key").agg(
        array_distinct(ordered_genres).alias("genres")
    )
    return (
        filter_by_values(catalogue.titles, tconst=tconst)
        .join(genre_lists, "title_key", "left")
        .select(
            "tconst",
            "primary_title",
            array_join("genres", ",").alias("genre_list"),
            coalesce(array_size("genres"), lit(0)).alias("genre_count"),
        )
    )


def titles_by_genre(
    spark: SparkSession, location: str, genre: str = "Drama"
) -> DataFrame:
    """Return titles with `genre` in any position, flagging whether it is their primary genre."""
    catalogue = open_catalogue(spark, location)
    genre_matches = (
        catalogue.genres.filter(col("genre_name") == genre)
        .groupBy("title_key")
        .agg((F.min("genre_order") == 0).alias("is_primary_genre"))
    )
    return catalogue.titles.join(genre_matches, "title_key").select(
        "tconst", "primary_title", "title_type", "release_year", "is_primary_genre"
    )


def titles_by_year(spark: SparkSession, location: str, year: int = 2023) -> DataFrame:
    """Return titles of any type released in `year`."""
    return (
        open_catalogue(spark, location)
        .titles_where(col("release_year") == year)
        .select(
            "tconst",
            "primary_title",
            "title_type",
            "is_adult",
            "release_year",
            "runtime_minutes",
        )
    )


def top_genres(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """Return the top `k` genres by row count in the title-genre bridge table."""
    genre_bridge = open_catalogue(spark, location).genres
    counts = genre_bridge.groupBy("genre_name").agg(count("*").alias("link_count"))
    ranked = top_k(counts, [desc("link_count"), "genre_name"], k)
    return ranked.select("place", "genre_name", "link_count")


def runtime_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return movie counts and the min, mean and max known runtime per release year."""
    runtime = null_if_missing_number("runtime_minutes")
    return (
        filter_known_year(filter_movies(open_catalogue(spark, location).titles))
        .groupBy("release_year")
        .agg(
            count("*").alias("movies"),
            count(runtime).alias("timed_movies"),
            F.min(runtime).alias("min_runtime"),
            avg(runtime).alias("avg_runtime"),
            F.max(runtime).alias("max_runtime"),
        )
    )


def runtime_distribution(
    spark: SparkSession, location: str, width: int = 30
) -> DataFrame:
    """Return the count and share of movies in each runtime bucket of `width` minutes."""
    runtime = col("runtime_minutes")
    movies_with_runtime = filter_movies(open_catalogue(spark, location).titles).filter(
        runtime >= 0
    )
    bucket = (runtime - runtime % width).alias("band_start")
    return with_share(
        movies_with_runtime.groupBy(bucket).agg(count("*").alias("movies")),
        "movies",
        "share",
    )


def title_audiences(
    spark: SparkSession, location: str, audience: str | None = None
) -> DataFrame:
    """Label titles `adult` or `non_adult`, optionally filtering by `audience`."""
    label = when(col("is_adult") == 1, "adult").otherwise("non_adult").alias("audience")
    titles = open_catalogue(spark, location).titles
    return filter_by_values(
        titles.select("tconst", "primary_title", "title_type", label), audience=audience
    )


def adult_breakdown(spark: SparkSession, location: str) -> DataFrame:
    """Return the count and share of adult and non-adult titles within each title type."""
    labelled = title_audiences(spark, location)
    counts = labelled.groupBy("title_type", "audience").agg(count("*").alias("titles"))
    return with_share(counts, "titles", "share_of_type", by=["title_type"])


def title_overview(spark: SparkSession, location: str) -> DataFrame:
    """Return one wide row per title, with a distinct count for each type of related entity."""
    return _build_overview(
        open_catalogue(spark, location, rejoins=[TITLE_LOOKUP, SERIES_LOOKUP])
    ).drop("title_key")


def title_overview_after_merge(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Merge new snapshots into the star schema and return `title_overview` with `title_key`."""
    return _build_overview(
        StoredCatalogue(build_updated_lake(spark, data_dir, lake_dir, run))
    )


def _build_overview(catalogue: Catalogue) -> DataFrame:
    # Union and aggregate all bridge tables before joining to titles. This avoids join fan-out
    # between bridges, and the widest rows are joined only once.
    episodes = keep_known(
        catalogue.episodes, title_key=catalogue.title_ids.select("title_key")
    )
    codes = catalogue.akas(*CODE_KINDS).select(
        "title_key", *(col(f"{kind}_code").alias(kind) for kind in CODE_KINDS)
    )
    member_as_string = col("member").cast("string")
    bridge_rows = union_all(
        df.toDF("title_key", "kind", "member").withColumn("member", member_as_string)
        for df in (
            catalogue.genres.select("title_key", lit("genre"), "genre_name"),
            catalogue.crew.select("title_key", "crew_role", "name_key"),
            catalogue.credits.select("title_key", lit("person"), "name_key"),
            codes.unpivot("title_key", list(CODE_KINDS), "kind", "code").dropna(),
            episodes.select("series_title_key", lit("episode"), "title_key"),
        )
    )
    count_cols = {
        "genre": "genre_count",
        "director": "director_count",
        "writer": "writer_count",
        "person": "credited_people",
        "region": "region_count",
        "language": "language_count",
        "episode": "episode_count",
    }
    counts = (
        bridge_rows.distinct()
        .groupBy("title_key")
        .agg(
            *(
                count_if(col("kind") == kind).alias(name)
                for kind, name in count_cols.items()
            )
        )
    )
    return (
        catalogue.titles.join(catalogue.ratings, "title_key", "left")
        .join(counts, "title_key", "left")
        .fillna(0, subset=list(count_cols.values()))
        .select(
            "title_key",
            "tconst",
            "primary_title",
            "title_type",
            "release_year",
            "average_rating",
            "num_votes",
            *count_cols.values(),
        )
    )


def title_quantiles_approx(
    spark: SparkSession, location: str, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate runtime and vote percentiles per title type using mergeable sketches."""
    catalogue = open_catalogue(spark, location, rejoins=[TITLE_LOOKUP])
    values = (
        catalogue.titles.join(catalogue.ratings, "title_key", "left")
        .withColumn("runtime_minutes", null_if_missing_number("runtime_minutes"))
        .unpivot("title_type", ["runtime_minutes", "num_votes"], "measure", "value")
        .dropna(subset="value")
    )
    estimates = percentile_approx(
        "value", [pct / 100 for pct in percents], PERCENTILE_ACCURACY
    )
    return (
        values.groupBy("title_type", "measure")
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", posexplode("estimates").alias("index", "estimate"))
        .withColumn("pct", get(lit(list(percents)), "index"))
        .select("title_type", "measure", "pct", "value_count", "estimate")
    )
