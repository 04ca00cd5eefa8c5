"""Build specs that derive each star table from Silver, before surrogate keys are assigned."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim, when

from reelstar.functions.cleansing import NULL_MARKER, UNKNOWN, strip_json_brackets
from reelstar.operators.frames import literal_rows
from reelstar.operators.keys import smallest_per_key
from reelstar.operators.lists import explode_ordered, explode_roles, vocabulary

# Maps each crew role to the source column that lists the people in that role.
CREW_ROLE_COLUMNS = {"director": "directors", "writer": "writers"}


@dataclass(frozen=True)
class Lookup:
    """A dimension lookup that resolves the natural key in `column` to a surrogate `foreign_key`."""

    name: str
    column: str
    dimension: str
    foreign_key: str


@dataclass(frozen=True)
class BuildSpec:
    """Specification for building a star table.

    `candidates` transforms the cleaned `source` into rows, which get their foreign keys from
    `lookups` and are assigned surrogate keys in `key_order`.
    """

    source: str
    candidates: Callable[[DataFrame], DataFrame]
    key_order: tuple[str, ...]
    lookups: tuple[Lookup, ...] = ()


def surviving_people(names: DataFrame, *per: str) -> DataFrame:
    """Deduplicate people by `nconst` and any `per` columns, keeping the row that sorts first."""
    keys = ["nconst", *per]
    return smallest_per_key(
        names.select(*keys, "primary_name", "birth_year", "death_year"), keys
    )


def surviving_titles(titles: DataFrame, *per: str) -> DataFrame:
    """Deduplicate titles by `tconst` and any `per` columns, keeping the row that sorts first."""
    keys = ["tconst", *per]
    df = titles.withColumnRenamed("start_year", "release_year").select(
        *keys,
        "title_type",
        "primary_title",
        "original_title",
        "is_adult",
        "release_year",
        "end_year",
        "runtime_minutes",
    )
    return smallest_per_key(df, keys)


def _crew_roles(crew: DataFrame) -> DataFrame:
    roles = ({"crew_role": role} for role in CREW_ROLE_COLUMNS)
    return literal_rows(crew.sparkSession, roles, "crew_role string")


def _current_regions(codes: DataFrame) -> DataFrame:
    is_current = (col("is_historical") == "0") & (trim("region_code") != "")
    return codes.filter(is_current).drop("is_historical")


def _languages(codes: DataFrame) -> DataFrame:
    return codes.filter(trim("language_code") != "")


def _alternate_titles(akas: DataFrame) -> DataFrame:
    return akas.withColumnsRenamed({"title_id": "tconst", "title": "akas_title"})


def _credits(principals: DataFrame) -> DataFrame:
    # Some character lists arrive double-wrapped in JSON brackets, or as a wrapped null marker.
    source_characters = col("characters")
    characters = when(source_characters == NULL_MARKER, UNKNOWN).otherwise(
        strip_json_brackets(source_characters)
    )
    return principals.withColumns(
        {"ordering": col("ordering").try_cast("int"), "characters": characters}
    )


TITLE_LOOKUP = Lookup("title", "tconst", "dim_title", "title_key")
SERIES_LOOKUP = Lookup("series", "parent_tconst", "dim_title", "series_title_key")
PERSON_LOOKUP = Lookup("person", "nconst", "dim_name", "name_key")
GENRE_LOOKUP = Lookup("genre", "genre_name", "dim_genre", "genre_key")
PROFESSION_LOOKUP = Lookup(
    "profession", "profession", "dim_profession", "profession_key"
)
ROLE_LOOKUP = Lookup("role", "crew_role", "dim_crew", "crew_key")
REGION_LOOKUP = Lookup("region", "region_code", "dim_region", "region_key")
LANGUAGE_LOOKUP = Lookup("language", "language_code", "dim_language", "language_key")

BUILD_SPECS = {
    "dim_genre": BuildSpec(
        "title_basics",
        lambda titles: vocabulary(titles, "genres", "genre_name"),
        key_order=("genre_name",),
    ),
    "dim_profession": BuildSpec(
        "name_basics",
        lambda names: vocabulary(names, "primary_profession", "profession"),
        key_order=("profession",),
    ),
    "dim_crew": BuildSpec("title_crew", _crew_roles, key_order=("crew_role",)),
    "dim_region": BuildSpec(
        "ref_region_codes", _current_regions, key_order=("region_code",)
    ),
    "dim_language": BuildSpec(
        "ref_language_codes", _languages, key_order=("language_code",)
    ),
    "dim_name": BuildSpec("name_basics", surviving_people, key_order=("nconst",)),
    "dim_title": BuildSpec("title_basics", surviving_titles, key_order=("tconst",)),
    "bridge_title_genre": BuildSpec(
        "title_basics",
        lambda titles: explode_ordered(
            titles, "tconst", "genres", "genre_order", "genre_name"
        ),
        key_order=("title_key", "genre_order", "genre_key"),
        lookups=(TITLE_LOOKUP, GENRE_LOOKUP),
    ),
    "bridge_profession": BuildSpec(
        "name_basics",
        lambda names: explode_ordered(
            names, "nconst", "primary_profession", "position", "profession"
        ).withColumn("is_primary", (col("position") == 0).cast("int")),
        key_order=("name_key", "position", "profession_key"),
        lookups=(PERSON_LOOKUP, PROFESSION_LOOKUP),
    ),
    "bridge_title_crew": BuildSpec(
        "title_crew",
        lambda crew: explode_roles(
            crew, "tconst", CREW_ROLE_COLUMNS, "crew_role", "nconst"
        ),
        key_order=("title_key", "crew_key", "name_key"),
        lookups=(TITLE_LOOKUP, PERSON_LOOKUP, ROLE_LOOKUP),
    ),
    "bridge_akas": BuildSpec(
        "title_akas",
        _alternate_titles,
        key_order=(
            "title_key",
            "region_key",
            "language_key",
            "ordering",
            "akas_title",
            "is_original_title",
        ),
        lookups=(TITLE_LOOKUP, REGION_LOOKUP, LANGUAGE_LOOKUP),
    ),
    "dim_principals": BuildSpec(
        "title_principals",
        _credits,
        key_order=(
            "title_key",
            "ordering",
            "name_key",
            "category",
            "job",
            "characters",
        ),
        lookups=(TITLE_LOOKUP, PERSON_LOOKUP),
    ),
    "fact_title_ratings": BuildSpec(
        "title_ratings",
        lambda ratings: ratings,
        key_order=("title_key", "average_rating", "num_votes"),
        lookups=(TITLE_LOOKUP,),
    ),
    "fact_episodes": BuildSpec(
        "title_episode",
        lambda episodes: episodes,
        key_order=("series_title_key", "title_key", "season_number", "episode_number"),
        lookups=(TITLE_LOOKUP, SERIES_LOOKUP),
    ),
}


def get_filtering_lookups(table: str) -> list[Lookup]:
    """Return the lookups that can drop rows: references to titles or people from another source."""
    spec = BUILD_SPECS[table]
    return [
        dim_lookup
        for dim_lookup in spec.lookups
        if dim_lookup in (TITLE_LOOKUP, SERIES_LOOKUP, PERSON_LOOKUP)
        and BUILD_SPECS[dim_lookup.dimension].source != spec.source
    ]
