"""Periodic snapshot fact table of each title's rating and votes at the end of every week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    weekday,
    when,
)

from reelstar.operators.frames import measure
from reelstar.operators.joins import lookup_as_of
from reelstar.plans import gold
from reelstar.plans.dates import date_key
from reelstar.plans.incremental import ensure_lake_tables, merge_titles
from reelstar.run import Run
from reelstar.session import stage
from reelstar.sources.tables import read_table
from reelstar.streaming.rating_readings import RECENCY_ORDER_COLUMNS, get_valid_readings

WEEKLY_TABLE = "gold_fact_weekly_ratings"


def get_weekly_closing_readings(readings_df: DataFrame) -> DataFrame:
    """Return the latest reading per title and week, if any, keyed by the week's `sunday`."""
    recorded_date = to_date("recorded_at")
    sunday = date_add(recorded_date, 6 - weekday(recorded_date)).alias("sunday")
    latest_df = readings_df.groupBy("tconst", sunday).agg(
        F.max(struct(*RECENCY_ORDER_COLUMNS)).alias("latest")
    )
    return latest_df.select(
        "tconst", "sunday", "latest.average_rating", "latest.num_votes"
    )


def forward_fill_weeks(closing_df: DataFrame) -> DataFrame:
    """Forward-fill each closing reading until the title's next one or the dataset's last week.

    The window has one row per week regardless of how many readings a title has. Gaps are filled
    after the window is evaluated, so the forward-filled rows are never sorted.
    """
    title_window = Window.partitionBy("tconst").orderBy("sunday")
    end_exclusive = closing_df.agg(date_add(F.max("sunday"), 7)).scalar()
    span_days = datediff(
        coalesce(lead("sunday").over(title_window), end_exclusive), "sunday"
    )
    vote_delta = col("num_votes").cast("bigint") - lag("num_votes").over(title_window)
    day_offset = explode(sequence(lit(0), col("days_held") - 7, lit(7)))
    spans_df = closing_df.withColumns({"days_held": span_days, "gain": vote_delta})
    is_forward_filled = col("days_later") > 0
    return spans_df.withColumn("days_later", day_offset).select(
        "tconst",
        date_add("sunday", col("days_later")).alias("sunday"),
        "average_rating",
        "num_votes",
        when(is_forward_filled, 0).otherwise(col("gain")).alias("votes_gained"),
        is_forward_filled.alias("carried_forward"),
    )


def weekly_ratings(readings_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return one row per known title and week, with the title version as of the end of the week."""
    closing_df = get_weekly_closing_readings(get_valid_readings(readings_df))
    matched_df = stage(
        closing_df.join(versions_df.filter("is_current"), "tconst", "left_semi")
    )
    next_monday = date_add("sunday", 1).cast("timestamp_ntz")
    weekly_df = forward_fill_weeks(matched_df).withColumn(
        "week_end", next_monday - expr("INTERVAL 1 MICROSECOND")
    )
    periods_df = versions_df.select("tconst", "title_key", "effective_date", "end_date")
    return lookup_as_of(weekly_df, periods_df, "tconst", "week_end").select(
        "tconst",
        date_key(col("sunday")),
        "title_key",
        "average_rating",
        "num_votes",
        "votes_gained",
        "carried_forward",
    )


def rating_weekly_snapshot(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Write each title's closing rating and vote gain for every week since its first reading.

    Weeks run from Monday to Sunday. Weeks without a reading are forward-filled and flagged as
    `carried_forward`. Late-arriving readings are assigned to the week in which they were recorded.
    """
    lake = ensure_lake_tables(spark, data_dir, lake_dir, ["dim_title"], run)
    versions_df = lake.load(
        [merge_titles(lake, read_table(spark, data_dir, "refresh_lines"))]
    )
    weekly_df = weekly_ratings(
        read_table(spark, data_dir, "rating_readings"), versions_df
    )
    lake.overwrite(
        WEEKLY_TABLE,
        weekly_df.withColumns(gold.audit_columns(lake.run)),
        measure,
        built_on=gold.builds(lake, ["dim_title"]),
    )
    return lake.read(WEEKLY_TABLE).select(weekly_df.columns)
