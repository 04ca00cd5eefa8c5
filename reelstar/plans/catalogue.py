"""Read access to the catalogue for reports and checks, backed by a built lake or a snapshot.

Both implementations return the same rows. In a lake, `title_key` and `name_key` are the stored
surrogate keys. In a snapshot they are the natural keys, so an ad hoc report does not need to
generate keys or store tables, and Spark reads only the required columns. Callers may join on these
keys, but should display and sort by `tconst` and `nconst`.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, monotonically_increasing_id

from reelstar.errors import StaleTableError
from reelstar.functions.cleansing import UNKNOWN
from reelstar.operators.joins import keep_known, lookup_salted
from reelstar.operators.sizing import is_broadcastable
from reelstar.plans.bronze import bronze_table
from reelstar.plans.gold import (
    read_cleaned_source,
    gold_table,
    get_linked_titles,
    read_silver_source,
)
from reelstar.plans.model import CODE_DIMENSIONS, STAR, UNKNOWN_KEY
from reelstar.plans.recipes import (
    PERSON_LOOKUP,
    BUILD_SPECS,
    SERIES_LOOKUP,
    TITLE_LOOKUP,
    Lookup,
    get_filtering_lookups,
    surviving_titles,
)
from reelstar.plans.status import read_status, require_finished_refresh
from reelstar.run import run_concurrently
from reelstar.session import stage
from reelstar.sources.lake import Lake, TableRecord
from reelstar.sources.tables import read_table

CODE_KINDS = ("region", "language")


class Catalogue(ABC):
    """Bronze, Silver and Gold tables, plus star schema views with small dimensions pre-joined."""

    # Root of the backing lake, if any. Also the default output location for jobs.
    lake_dir: str | None = None

    @abstractmethod
    def bronze(self, source: str) -> DataFrame:
        """Return the raw data for a source."""

    @abstractmethod
    def silver(self, source: str) -> DataFrame:
        """Return the cleaned data for a source."""

    @abstractmethod
    def gold(self, table: str) -> DataFrame:
        """Return all rows of a star schema table."""

    @abstractmethod
    def known(self, dimension: str) -> DataFrame:
        """Return the natural keys of `dim_title` or `dim_name`, possibly with duplicates."""

    @abstractmethod
    def codes(self, kind: str) -> DataFrame:
        """Return the region or language code list as `<kind>_code` and `<kind>_description`."""

    @abstractmethod
    def akas(self, *kinds: str) -> DataFrame:
        """Return alternate titles with the canonical `<kind>_code`, or null for unlisted codes."""

    @abstractmethod
    def numbered_credits(self) -> tuple[DataFrame, DataFrame]:
        """Return the credits and `person_ids` with 64-bit keys, for shuffle-heavy jobs."""

    @abstractmethod
    def _labelled(self, bridge: str, dimension: str) -> DataFrame:
        """Return a bridge table with its labels from a static dimension."""

    def candidates(self, table: str) -> DataFrame:
        """Return a Gold table's candidate rows from Silver, with natural keys and any orphans."""
        build_spec = BUILD_SPECS[table]
        return build_spec.candidates(self.silver(build_spec.source))

    def gold_where(self, table: str, condition: Column) -> DataFrame:
        """Filter a star schema table on its values. `condition` should be highly selective."""
        return self.gold(table).filter(condition)

    @cached_property
    def titles(self) -> DataFrame:
        """One row per title, with its current values."""
        return self.gold("dim_title")

    def titles_where(self, condition: Column) -> DataFrame:
        """Filter titles on their values. `condition` should be highly selective."""
        return self.titles.filter(condition)

    @cached_property
    def people(self) -> DataFrame:
        return self.gold("dim_name")

    @cached_property
    def title_ids(self) -> DataFrame:
        """`title_key` and `tconst` of every title."""
        return self.titles.select("title_key", "tconst")

    @cached_property
    def person_ids(self) -> DataFrame:
        """`name_key` and `nconst` of every person."""
        return self.people.select("name_key", "nconst")

    @property
    def title_count(self) -> Column:
        """The number of titles, as a scalar subquery."""
        return self.title_ids.agg(count("*")).scalar()

    @cached_property
    def genres(self) -> DataFrame:
        bridge_df = self._labelled("bridge_title_genre", "dim_genre")
        return bridge_df.select("title_key", "genre_name", "genre_order")

    @cached_property
    def distinct_genres(self) -> DataFrame:
        """Distinct title and genre pairs, ignoring genre order."""
        return self.genres.select("title_key", "genre_name").distinct()

    @cached_property
    def professions(self) -> DataFrame:
        bridge_df = self._labelled("bridge_profession", "dim_profession")
        return bridge_df.select("name_key", "profession", "is_primary")

    @cached_property
    def crew(self) -> DataFrame:
        bridge_df = self._labelled("bridge_title_crew", "dim_crew")
        return bridge_df.select("title_key", "crew_role", "name_key")

    @cached_property
    def credits(self) -> DataFrame:
        return self.gold("dim_principals").select(
            "title_key", "name_key", "category", "job"
        )

    @cached_property
    def ratings(self) -> DataFrame:
        return self.gold("fact_title_ratings").select(
            "title_key", "average_rating", "num_votes"
        )

    @cached_property
    def episodes(self) -> DataFrame:
        return self.gold("fact_episodes").select(
            "title_key", "series_title_key", "season_number", "episode_number"
        )


class StoredCatalogue(Catalogue):
    """Catalogue backed by a lake. Rejects tables whose keys come from inconsistent builds."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.lake_dir = lake.root
        self._builds: dict[str, str] = {}
        self._status = read_status(lake)

    def bronze(self, source: str) -> DataFrame:
        return self.lake.read(bronze_table(source))

    def silver(self, source: str) -> DataFrame:
        return read_silver_source(self.lake, source)

    def gold(self, table: str) -> DataFrame:
        return self.lake.load([self._record(table)])

    def _record(self, table: str) -> TableRecord:
        if require_finished_refresh(self.lake) != self._status:
            raise StaleTableError(
                f"{self.lake.root} was refreshed while it was being read"
            )
        record = self.lake.require(gold_table(table))
        for name, build in (
            {gold_table(table): record.build} | record.built_on
        ).items():
            if self._builds.setdefault(name, build) != build:
                raise StaleTableError(f"{name} was built again while it was being read")
        return record

    def known(self, dimension: str) -> DataFrame:
        return self.gold(dimension).select(STAR[dimension].natural_key)

    def codes(self, kind: str) -> DataFrame:
        return self._listed(kind).select(f"{kind}_code", f"{kind}_description")

    def akas(self, *kinds: str) -> DataFrame:
        code_lookups = {
            f"{kind}_key": self._listed(kind).select(f"{kind}_key", f"{kind}_code")
            for kind in kinds
        }
        df = lookup_salted(self.gold("bridge_akas"), code_lookups, "left")
        return df.select("title_key", "akas_title", *(f"{kind}_code" for kind in kinds))

    def numbered_credits(self) -> tuple[DataFrame, DataFrame]:
        return self.credits, self.person_ids

    @cached_property
    def titles(self) -> DataFrame:
        return get_linked_titles(self.lake, self._record("dim_title"))

    def _listed(self, kind: str) -> DataFrame:
        return self.gold(f"dim_{kind}").filter(col(f"{kind}_key") != UNKNOWN_KEY)

    def _labelled(self, bridge: str, dimension: str) -> DataFrame:
        spec = STAR[dimension]
        labels = self.gold(dimension).select(spec.key, spec.natural_key)
        return lookup_salted(self.gold(bridge), {spec.key: labels})


class SnapshotCatalogue(Catalogue):
    """Catalogue derived on demand from source tables, equivalent to an initial load."""

    def __init__(
        self, spark: SparkSession, data_dir: str, rejoins: Collection[Lookup] = ()
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.rejoins = rejoins
        self._cleaned: dict[str, DataFrame] = {}

    def bronze(self, source: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, source)

    def silver(self, source: str) -> DataFrame:
        if source not in self._cleaned:
            self._cleaned[source] = read_cleaned_source(
                self.spark, self.data_dir, source
            )
        return self._cleaned[source]

    def gold(self, table: str) -> DataFrame:
        spec, df = STAR[table], self.candidates(table)
        if table in CODE_DIMENSIONS:
            unknown_member = self.spark.range(1, numPartitions=1).select(
                lit(UNKNOWN), lit(UNKNOWN)
            )
            df = df.union(unknown_member)
        if spec.natural_key:
            return df.withColumn(spec.key, col(spec.natural_key))
        return self._linked(table, df, lambda lookup: self.known(lookup.dimension))

    def gold_where(self, table: str, condition: Column) -> DataFrame:
        # Filter first so that only the keys of the few matching rows are looked up or deduplicated.
        spec, build_spec = STAR[table], BUILD_SPECS[table]
        if table in (TITLE_LOOKUP.dimension, PERSON_LOOKUP.dimension):
            source_df = self.silver(build_spec.source)
            key = spec.natural_key
            matching_df = source_df.withColumnRenamed(
                "start_year", "release_year"
            ).filter(condition)
            df = keep_known(
                source_df, **{key: stage(matching_df.select(key).distinct())}
            )
            return (
                build_spec.candidates(df)
                .filter(condition)
                .withColumn(spec.key, col(key))
            )
        if not get_filtering_lookups(table):
            return super().gold_where(table, condition)
        df = stage(self.candidates(table).filter(condition))

        def get_referenced_keys(lookup: Lookup) -> DataFrame:
            dimension_keys = self.known(lookup.dimension).toDF("key")
            return stage(keep_known(dimension_keys, key=df.select(lookup.column)))

        return self._linked(table, df, get_referenced_keys)

    def _linked(
        self, table: str, df: DataFrame, get_valid_keys: Callable[[Lookup], DataFrame]
    ) -> DataFrame:
        lookups = (
            lookup
            for lookup in get_filtering_lookups(table)
            if lookup not in self.rejoins
        )
        df = keep_known(
            df, **{lookup.column: get_valid_keys(lookup) for lookup in lookups}
        )
        return df.withColumnsRenamed(
            {
                lookup.column: lookup.foreign_key
                for lookup in (TITLE_LOOKUP, SERIES_LOOKUP, PERSON_LOOKUP)
            }
        )

    def known(self, dimension: str) -> DataFrame:
        # Cleaning never modifies keys, so they can be read directly from Bronze.
        return (
            self.bronze(BUILD_SPECS[dimension].source)
            .select(STAR[dimension].natural_key)
            .dropna()
        )

    def codes(self, kind: str) -> DataFrame:
        return self.candidates(f"dim_{kind}")

    def akas(self, *kinds: str) -> DataFrame:
        df = self.gold("bridge_akas")
        for kind in kinds:
            df = with_canonical_code(
                df, self.codes(kind), f"{kind}_code", f"{kind}_code"
            )
        return df.select("title_key", "akas_title", *(f"{kind}_code" for kind in kinds))

    def numbered_credits(self) -> tuple[DataFrame, DataFrame]:
        def assign_surrogate_keys(lookup: Lookup) -> DataFrame:
            key = monotonically_increasing_id().alias(lookup.foreign_key)
            return stage(
                self.known(lookup.dimension).distinct().select(key, lookup.column)
            )

        ids = run_concurrently(
            self.spark, (TITLE_LOOKUP, PERSON_LOOKUP), assign_surrogate_keys
        )
        credits = self.candidates("dim_principals")
        return (
            lookup_salted(credits, {lookup.column: ids[lookup] for lookup in ids}),
            ids[PERSON_LOOKUP],
        )

    def titles_where(self, condition: Column) -> DataFrame:
        # Spark cannot push the filter below deduplication. Pre-filter by key so that titles with
        # no matching rows are never cleaned, sorted or shuffled.
        df = self.silver("title_basics").withColumnRenamed("start_year", "release_year")
        matching_keys = df.filter(condition).select("tconst")
        if not is_broadcastable(matching_keys):
            matching_keys = stage(matching_keys.distinct())
        titles = surviving_titles(
            lookup_salted(df, {"tconst": matching_keys}, "left_semi")
        )
        return titles.filter(condition).withColumn("title_key", col("tconst"))

    @cached_property
    def title_ids(self) -> DataFrame:
        return (
            self.known("dim_title")
            .distinct()
            .selectExpr("tconst AS title_key", "tconst")
        )

    @cached_property
    def person_ids(self) -> DataFrame:
        return (
            self.known("dim_name").distinct().selectExpr("nconst AS name_key", "nconst")
        )

    def _labelled(self, bridge: str, dimension: str) -> DataFrame:
        return self.gold(bridge)


def with_canonical_code(
    df: DataFrame, codes: DataFrame, column: str, listed: str
) -> DataFrame:
    """Set `listed` to the canonical code matching `column` case-insensitively, or null if none."""
    lowercase_code = lower(column).alias("_folded")
    canonical_codes = codes.groupBy(lowercase_code).agg(F.min(column).alias("_listed"))
    canonical_codes = canonical_codes.filter(col("_folded") != UNKNOWN.lower())
    joined = lookup_salted(
        df.select("*", lowercase_code), {"_folded": canonical_codes}, "left"
    )
    return joined.withColumn(listed, col("_listed")).drop("_folded", "_listed")


def has_gold_tables(lake: Lake) -> bool:
    """Return whether the location is a lake with Gold tables rather than a source directory."""
    return any(
        name.startswith(gold_table("")) for name in lake.files.children(lake.root)
    )


def open_catalogue(
    spark: SparkSession, location: str, rejoins: Collection[Lookup] = ()
) -> Catalogue:
    """Open a catalogue over a built lake or a directory of source tables.

    Callers whose own joins drop unknown titles, series or people can list those lookups in
    `rejoins`. A snapshot catalogue then skips them, avoiding a shuffle of its largest tables.
    """
    lake = Lake(spark, location)
    if has_gold_tables(lake):
        return StoredCatalogue(lake)
    return SnapshotCatalogue(spark, location, rejoins)
