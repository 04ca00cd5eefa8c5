"""Warehouse input tables and their explicit schemas. Types are never inferred."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Source:
    """Definition of a source file whose columns are all strings.

    `columns` maps each warehouse column name to its name in the file header.
    """

    name: str
    file_stem: str
    columns: dict[str, str]
    key: tuple[str, ...]
    list_columns: tuple[str, ...] = ()
    numeric_columns: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} string" for column in self.columns)

    def file_name(self, extension: str = "tsv") -> str:
        return f"{self.file_stem}.{extension}"


def _index_by_name(*sources: Source) -> dict[str, Source]:
    return {source.name: source for source in sources}


# The seven source files in a full snapshot.
SOURCES = _index_by_name(
    Source(
        "name_basics",
        "name.basics",
        {
            "nconst": "nconst",
            "primary_name": "primaryName",
            "birth_year": "birthYear",
            "death_year": "deathYear",
            "primary_profession": "primaryProfession",
            "known_for_titles": "knownForTitles",
        },
        key=("nconst",),
        list_columns=("primary_profession", "known_for_titles"),
        numeric_columns=("birth_year", "death_year"),
    ),
    Source(
        "title_basics",
        "title.basics",
        {
            "tconst": "tconst",
            "title_type": "titleType",
            "primary_title": "primaryTitle",
            "original_title": "originalTitle",
            "is_adult": "isAdult",
            "start_year": "startYear",
            "end_year": "endYear",
            "runtime_minutes": "runtimeMinutes",
            "genres": "genres",
        },
        key=("tconst",),
        list_columns=("genres",),
        numeric_columns=("is_adult", "start_year", "end_year", "runtime_minutes"),
    ),
    Source(
        "title_akas",
        "title.akas",
        {
            "title_id": "titleId",
            "ordering": "ordering",
            "title": "title",
            "region_code": "region",
            "language_code": "language",
            "aka_types": "types",
            "attributes": "attributes",
            "is_original_title": "isOriginalTitle",
        },
        key=("title_id", "ordering"),
        numeric_columns=("ordering", "is_original_title"),
    ),
    Source(
        "title_crew",
        "title.crew",
        {"tconst": "tconst", "directors": "directors", "writers": "writers"},
        key=("tconst",),
        list_columns=("directors", "writers"),
    ),
    Source(
        "title_episode",
        "title.episode",
        {
            "tconst": "tconst",
            "parent_tconst": "parentTconst",
            "season_number": "seasonNumber",
            "episode_number": "episodeNumber",
        },
        key=("tconst",),
        numeric_columns=("season_number", "episode_number"),
    ),
    Source(
        "title_principals",
        "title.principals",
        {
            "tconst": "tconst",
            "ordering": "ordering",
            "nconst": "nconst",
            "category": "category",
            "job": "job",
            "characters": "characters",
        },
        key=("tconst", "ordering"),
    ),
    Source(
        "title_ratings",
        "title.ratings",
        {
            "tconst": "tconst",
            "average_rating": "averageRating",
            "num_votes": "numVotes",
        },
        key=("tconst",),
        numeric_columns=("average_rating", "num_votes"),
    ),
)

# Reference tables that map region and language codes to their names.
CODE_LISTS = _index_by_name(
    Source(
        "ref_region_codes",
        "region_codes",
        {
            "region_code": "RegionCode",
            "region_description": "RegionDescription",
            "is_historical": "IsHistorical",
        },
        key=("region_code",),
    ),
    Source(
        "ref_language_codes",
        "language_codes",
        {
            "language_code": "LanguageCode",
            "language_description": "LanguageDescription",
        },
        key=("language_code",),
    ),
)

SCHEMAS = {
    **{name: source.schema for name, source in (SOURCES | CODE_LISTS).items()},
    "refresh_lines": (
        "file_id bigint, line_no bigint, source_file string, snapshot_at timestamp_ntz, "
        "received_at timestamp_ntz, line_text string"
    ),
    "rating_readings": (
        "tconst string, average_rating string, num_votes string, recorded_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "code_pages": "page_id bigint, url string, html string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the Parquet file or directory `<name>.parquet` in `data_dir`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
