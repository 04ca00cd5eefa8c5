"""Build the date dimension."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    date_format,
    dayofmonth,
    dayofyear,
    explode,
    lit,
    make_date,
    month,
    quarter,
    sequence,
    weekday,
    weekofyear,
    year,
)

from reelstar.operators.frames import literal_rows
from reelstar.sources.delimited import QUOTED_CSV_OPTIONS
from reelstar.sources.lake import Lake
from reelstar.sources.tables import read_table

DATE_TABLE = "gold_dim_date"

HOLIDAY_SCHEMA = "full_date date, holiday_name string"

# Default holidays, used unless the caller overrides them.
HOLIDAYS = (
    (date(2023, 12, 25), "Winter Feast"),
    (date(2024, 1, 1), "New Year"),
    (date(2024, 3, 29), "Spring Day"),
)


def date_key(date_column: Column) -> Column:
    """Return the date dimension key as a YYYYMMDD integer."""
    return (
        year(date_column) * 10_000 + month(date_column) * 100 + dayofmonth(date_column)
    ).alias("date_key")


def build_calendar(events_df: DataFrame, time_column: str) -> DataFrame:
    """Generate one row per day for every year from the earliest to the latest in `time_column`."""
    years_df = events_df.agg(
        sequence(year(F.min(time_column)), year(F.max(time_column))).alias("years")
    )
    year_start = make_date("year", lit(1), lit(1))
    year_end = make_date("year", lit(12), lit(31))
    dates_df = years_df.select(explode("years").alias("year")).select(
        explode(sequence(year_start, year_end)).alias("full_date")
    )
    full_date = col("full_date")
    day_of_week = weekday(full_date) + 1
    return dates_df.select(
        date_key(full_date),
        full_date,
        day_of_week.alias("day_of_week"),
        date_format(full_date, "EEEE").alias("day_name"),
        dayofmonth(full_date).alias("day_of_month"),
        dayofyear(full_date).alias("day_of_year"),
        weekofyear(full_date).alias("week_number"),
        month(full_date).alias("month_number"),
        date_format(full_date, "MMMM").alias("month_name"),
        quarter(full_date).alias("quarter_number"),
        concat(lit("Q"), quarter(full_date).cast("string")).alias("quarter_name"),
        year(full_date).alias("calendar_year"),
        (day_of_week >= 6).alias("is_weekend"),
    )


def with_fiscal_periods(dates_df: DataFrame, first_month: int) -> DataFrame:
    """Add the fiscal year, quarter and period. A fiscal year is labelled by the year it ends in."""
    if not 1 <= first_month <= 12:
        raise ValueError("a fiscal year must start in a month from 1 to 12")
    shifted_date = add_months("full_date", (13 - first_month) % 12)
    return dates_df.withColumns(
        {
            "fiscal_year": year(shifted_date),
            "fiscal_quarter": quarter(shifted_date),
            "fiscal_period": month(shifted_date),
        }
    )


def with_holidays(dates_df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    """Add `holiday_name` and `is_holiday`, keeping the lexicographically first name per date."""
    deduplicated_df = holidays_df.groupBy("full_date").agg(
        F.min("holiday_name").alias("holiday_name"), lit(True).alias("is_holiday")
    )
    joined_df = dates_df.join(deduplicated_df, "full_date", "left").fillna(
        {"is_holiday": False}
    )
    return joined_df.select(*dates_df.columns, "holiday_name", "is_holiday")


def date_dimension(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    first_fiscal_month: int | None = None,
    holidays: str | None = None,
) -> DataFrame:
    """Write the date dimension for the range of years in which ratings were recorded.

    Set `first_fiscal_month` to add fiscal years, quarters and periods. Set `holidays` to the path
    of a CSV file of dates and names, with a header row, to add the holiday columns.
    """
    lake = Lake(spark, lake_dir)
    dates_df = build_calendar(
        read_table(spark, data_dir, "rating_readings"), "recorded_at"
    )
    if first_fiscal_month is not None:
        dates_df = with_fiscal_periods(dates_df, first_fiscal_month)
    if holidays:
        reader = spark.read.schema(HOLIDAY_SCHEMA).options(**QUOTED_CSV_OPTIONS)
        dates_df = with_holidays(dates_df, reader.csv(holidays, mode="FAILFAST"))
    lake.overwrite(DATE_TABLE, dates_df)
    return lake.read(DATE_TABLE)


def fiscal_holiday_calendar(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    first_fiscal_month: int = 4,
    holidays: Iterable[tuple[date, str]] = HOLIDAYS,
    namespace: str | None = None,
) -> DataFrame:
    """Write the date dimension with holiday and fiscal columns, and return them for every date.

    The full dimension is registered in `namespace` so it can be queried by name in SQL.
    """
    lake = Lake(spark, lake_dir)
    holiday_rows = (
        {"full_date": day.isoformat(), "holiday_name": name} for day, name in holidays
    )
    dates_df = build_calendar(
        read_table(spark, data_dir, "rating_readings"), "recorded_at"
    )
    dates_df = with_fiscal_periods(dates_df, first_fiscal_month)
    lake.overwrite(
        DATE_TABLE,
        with_holidays(dates_df, literal_rows(spark, holiday_rows, HOLIDAY_SCHEMA)),
    )
    return spark.table(f"{lake.register(namespace)}.{DATE_TABLE}").select(
        "date_key",
        "is_holiday",
        "holiday_name",
        "fiscal_year",
        "fiscal_quarter",
        "fiscal_period",
    )
