"""Star schema: eight dimensions, two facts and four bridges, with constraints and clustering."""

from __future__ import annotations

from reelstar.functions.cleansing import MISSING_NUMBER, UNKNOWN
from reelstar.functions.times import OPEN_END
from reelstar.operators.constraints import Field, TableSpec

# Surrogate key of the unknown member, used for a missing, unlisted or historical region or language.
UNKNOWN_KEY = MISSING_NUMBER

DEFAULT_PRECISION = 10


def _key_field(
    name: str, references: str | None = None, default: int | None = None
) -> Field:
    return Field(
        name,
        "bigint",
        DEFAULT_PRECISION,
        None if default is None else str(default),
        references,
    )


def _number_field(name: str, default: int | None = MISSING_NUMBER) -> Field:
    return Field(
        name, "bigint", DEFAULT_PRECISION, None if default is None else str(default)
    )


def _flag_field(name: str) -> Field:
    return Field(name, "bigint", 1, "0")


def _text_field(name: str, max_length: int, default: str | None = None) -> Field:
    return Field(name, "string", max_length, default and f"'{default}'")


def _timestamp_field(name: str) -> Field:
    return Field(name, "timestamp_ntz")


AUDIT_FIELDS = (
    Field("loaded_by", "string", 200, nullable=True),
    Field("load_timestamp", "timestamp_ntz", nullable=True),
)


def _table(name: str, comment: str, *fields: Field, **options) -> TableSpec:
    return TableSpec(name, comment, fields + AUDIT_FIELDS, **options)


_TABLES = (
    _table(
        "dim_genre",
        "Every genre that a title lists",
        _key_field("genre_key"),
        _text_field("genre_name", 100),
        natural_key="genre_name",
    ),
    _table(
        "dim_profession",
        "Every profession that a person lists",
        _key_field("profession_key"),
        _text_field("profession", 200),
        natural_key="profession",
    ),
    _table(
        "dim_crew",
        "The roles of the crew lists",
        _key_field("crew_key"),
        _text_field("crew_role", 50),
        natural_key="crew_role",
    ),
    _table(
        "dim_region",
        "Current regions, and the member -9999 for all others",
        _key_field("region_key"),
        _text_field("region_code", 10),
        _text_field("region_description", 200),
        natural_key="region_code",
    ),
    _table(
        "dim_language",
        "Listed languages, and the member -9999 for all others",
        _key_field("language_key"),
        _text_field("language_code", 10),
        _text_field("language_description", 200),
        natural_key="language_code",
    ),
    _table(
        "dim_name",
        "One row per person, with the latest values only",
        _key_field("name_key"),
        _text_field("nconst", 20),
        _text_field("primary_name", 500),
        _number_field("birth_year"),
        _number_field("death_year"),
        _timestamp_field("modified_date"),
        natural_key="nconst",
    ),
    _table(
        "dim_title",
        "One row per version of a title",
        _key_field("title_key"),
        _text_field("tconst", 20),
        _text_field("title_type", 50),
        _text_field("primary_title", 1000),
        _text_field("original_title", 1000),
        _flag_field("is_adult"),
        _number_field("release_year"),
        _number_field("end_year"),
        _number_field("runtime_minutes"),
        _timestamp_field("effective_date"),
        Field("end_date", "timestamp_ntz", default=f"TIMESTAMP_NTZ '{OPEN_END}'"),
        Field("is_current", "boolean", default="true"),
        _timestamp_field("created_date"),
        _timestamp_field("modified_date"),
        natural_key="tconst",
        cluster_by=("release_year", "title_type"),
    ),
    _table(
        "bridge_title_genre",
        "The genres of each title; order 0 is the primary one",
        _key_field("title_genre_key"),
        _key_field("title_key", "dim_title"),
        _key_field("genre_key", "dim_genre"),
        _number_field("genre_order", default=0),
        cluster_by=("title_key", "genre_key"),
    ),
    _table(
        "bridge_profession",
        "The professions of each person",
        _key_field("title_profession_key"),
        _key_field("profession_key", "dim_profession"),
        _key_field("name_key", "dim_name"),
        _flag_field("is_primary"),
    ),
    _table(
        "bridge_title_crew",
        "The directors and writers of each title",
        _key_field("title_crew_key"),
        _key_field("crew_key", "dim_crew"),
        _key_field("title_key", "dim_title"),
        _key_field("name_key", "dim_name"),
        cluster_by=("title_key",),
    ),
    _table(
        "bridge_akas",
        "The names of each title by region and language",
        _key_field("title_akas_key"),
        _key_field("title_key", "dim_title"),
        _key_field("region_key", "dim_region", default=UNKNOWN_KEY),
        _key_field("language_key", "dim_language", default=UNKNOWN_KEY),
        _text_field("akas_title", 2000),
        _flag_field("is_original_title"),
        cluster_by=("title_key",),
    ),
    _table(
        "dim_principals",
        "One row per credit of a person on a title",
        _key_field("principal_key"),
        _key_field("name_key", "dim_name"),
        _key_field("title_key", "dim_title"),
        _number_field("ordering", default=None),
        _text_field("category", 100),
        _text_field("job", 1000, default=UNKNOWN),
        _text_field("characters", 2000, default=UNKNOWN),
        _timestamp_field("modified_date"),
        cluster_by=("title_key",),
    ),
    _table(
        "fact_title_ratings",
        "One row per rated title",
        _key_field("rating_key"),
        _key_field("title_key", "dim_title"),
        Field("average_rating", "float"),
        _number_field("num_votes", default=None),
        cluster_by=("title_key",),
    ),
    _table(
        "fact_episodes",
        "One row per episode, with its series",
        _key_field("episode_key"),
        _key_field("title_key", "dim_title"),
        _key_field("series_title_key", "dim_title"),
        _number_field("season_number"),
        _number_field("episode_number"),
        cluster_by=("series_title_key",),
    ),
)

STAR = {table.name: table for table in _TABLES}

CODE_DIMENSIONS = ("dim_region", "dim_language")
FIXED_DIMENSIONS = ("dim_genre", "dim_profession", "dim_crew", *CODE_DIMENSIONS)

# Tables grouped by load sign-off phase.
PHASES = {
    1: FIXED_DIMENSIONS,
    2: ("dim_name", "dim_title"),
    3: ("bridge_title_genre", "bridge_profession", "bridge_title_crew", "bridge_akas"),
    4: ("dim_principals", "fact_title_ratings", "fact_episodes"),
}

# Expected (min, max) row count of each table for a full catalogue.
ROW_COUNT_BOUNDS = {
    "dim_genre": (20, 35),
    "dim_profession": (40, 55),
    "dim_crew": (2, 2),
    "dim_region": (200, 300),
    "dim_language": (150, 220),
    "dim_name": (14_000_000, 16_000_000),
    "dim_title": (11_000_000, 13_000_000),
    "bridge_title_genre": (15_000_000, 22_000_000),
    "bridge_profession": (15_000_000, 25_000_000),
    "bridge_title_crew": (10_000_000, 35_000_000),
    "bridge_akas": (45_000_000, 60_000_000),
    "dim_principals": (90_000_000, 100_000_000),
    "fact_title_ratings": (1_500_000, 1_800_000),
    "fact_episodes": (8_000_000, 10_000_000),
}
