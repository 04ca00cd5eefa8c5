"""Maintain rating tables from a stream that includes late and duplicate readings.

Lateness is unbounded, so a watermark could never evict streaming state. These jobs keep their
state in lake tables instead, and each batch touches only the keys and time ranges it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date, unix_date

from reelstar.functions.measures import mean_of_parts, split_for_exact_sum
from reelstar.operators.frames import literal_rows
from reelstar.operators.joins import lookup
from reelstar.operators.layout import skipping_filter
from reelstar.plans import silver
from reelstar.plans.catalogue import SnapshotCatalogue
from reelstar.session import stage
from reelstar.sources.lake import Lake
from reelstar.sources.ranged_parts import ValueRange
from reelstar.sources.tables import table_path
from reelstar.streaming.feeds import (
    batch_part_name,
    process_available_batches,
    open_stream,
)
from reelstar.streaming.keyed_table import KeyedTable

# Readings are compared on these columns from left to right; the greatest is the latest.
RECENCY_ORDER_COLUMNS = ("recorded_at", "received_at", "num_votes", "average_rating")

# Deduplication key for readings.
READING_COLUMNS = ["tconst", "recorded_at", "average_rating", "num_votes"]

COUNTED_READINGS_TABLE = "counted_readings"
DAILY_KEY_COLUMNS = ["reading_date", "genre_name"]
DAILY_SCHEMA = (
    "reading_date date, genre_name string, readings bigint, rating_sum decimal(28,7), "
    "huge_rating_sum double, most_votes int"
)


def get_valid_readings(readings_df: DataFrame) -> DataFrame:
    """Apply the Silver ratings rules and drop readings missing a title, event time or measure."""
    return silver.clean(readings_df, "title_ratings").dropna(subset=READING_COLUMNS)


def latest_ratings_table(lake: Lake) -> KeyedTable:
    return KeyedTable(lake, "latest_ratings", ["tconst"])


def upsert_latest_ratings(
    lake: Lake, initial_ratings_df: DataFrame, readings_df: DataFrame
) -> None:
    """Upsert each title's latest reading into a table seeded from the cleaned ratings file."""
    table = latest_ratings_table(lake)
    null_ts = lit(None).cast("timestamp_ntz")
    seed_df = initial_ratings_df.withColumns(
        {"recorded_at": null_ts, "received_at": null_ts}
    )
    reading = struct(*RECENCY_ORDER_COLUMNS).alias("reading")
    table.seed(seed_df.select("tconst", reading))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_reading = F.max("reading").alias("reading")
        valid_df = get_valid_readings(batch_df).select("tconst", reading)
        table.accumulate(
            batch_id, valid_df.groupBy("tconst").agg(latest_reading), latest_reading
        )

    process_available_batches(lake, table.name, readings_df, process_batch)


def daily_ratings_table(lake: Lake) -> KeyedTable:
    return KeyedTable(lake, "genre_daily_ratings", DAILY_KEY_COLUMNS)


def update_daily_ratings(
    lake: Lake, genres_df: DataFrame, readings_df: DataFrame
) -> None:
    """Add deduplicated readings to daily genre aggregates via `genres_df` (tconst, genre_name)."""
    table = daily_ratings_table(lake)
    table.seed(literal_rows(lake.spark, [], DAILY_SCHEMA))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rating, huge_rating = split_for_exact_sum(col("average_rating"))
        new_df = lookup(
            _record_new_readings(lake, get_valid_readings(batch_df), batch_id),
            genres_df,
            "tconst",
        ).select(
            "reading_date",
            "genre_name",
            lit(1).alias("readings"),
            rating.alias("rating_sum"),
            huge_rating.alias("huge_rating_sum"),
            col("num_votes").alias("most_votes"),
        )
        aggregates = [
            F.sum("readings").alias("readings"),
            F.sum("rating_sum").alias("rating_sum"),
            F.sum("huge_rating_sum").alias("huge_rating_sum"),
            F.max("most_votes").alias("most_votes"),
        ]
        table.accumulate(
            batch_id, new_df.groupBy(DAILY_KEY_COLUMNS).agg(*aggregates), *aggregates
        )

    process_available_batches(lake, table.name, readings_df, process_batch)


def _record_new_readings(
    lake: Lake, readings_df: DataFrame, batch_id: int
) -> DataFrame:
    new_df = (
        readings_df.select(READING_COLUMNS)
        .distinct()
        .withColumn("reading_date", to_date("recorded_at"))
    )
    date_range = ValueRange.of(readings_df, unix_date(to_date("recorded_at")))
    if date_range is None:
        return new_df
    if existing_parts := date_range.parts_in(lake, COUNTED_READINGS_TABLE):
        new_df = stage(new_df)
        key_filter = skipping_filter(new_df, "reading_date") & skipping_filter(
            new_df, "tconst"
        )
        new_df = new_df.join(
            lake.load(existing_parts).filter(key_filter), READING_COLUMNS, "left_anti"
        )
    sorted_df = new_df.sortWithinPartitions("reading_date", "tconst")
    return lake.load(
        [
            lake.append(
                COUNTED_READINGS_TABLE,
                date_range.part_name(batch_part_name(batch_id)),
                sorted_df,
            )
        ]
    )


def _open_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_stream(
        spark, table_path(data_dir, "rating_readings"), "rating_readings"
    )


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest readings received since the last run and return the latest rating per title."""
    lake = Lake(spark, lake_dir)
    initial_ratings_df = SnapshotCatalogue(spark, data_dir).silver("title_ratings")
    upsert_latest_ratings(
        lake, initial_ratings_df, _open_readings_stream(spark, data_dir)
    )
    latest_df = latest_ratings_table(lake).read().select("tconst", "reading.*")
    return latest_df.select("tconst", "average_rating", "num_votes", "recorded_at")


def stream_genre_daily_ratings(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest readings received since the last run and return daily aggregates per genre."""
    lake = Lake(spark, lake_dir)
    bridge_df = SnapshotCatalogue(spark, data_dir).candidates("bridge_title_genre")
    genres_df = bridge_df.select("tconst", "genre_name").distinct()
    update_daily_ratings(lake, genres_df, _open_readings_stream(spark, data_dir))
    sum_columns = map(col, ("rating_sum", "huge_rating_sum", "readings"))
    mean_rating = mean_of_parts(*sum_columns).alias("mean_rating")
    return (
        daily_ratings_table(lake)
        .read()
        .select(*DAILY_KEY_COLUMNS, "readings", mean_rating, "most_votes")
    )
