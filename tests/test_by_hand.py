"""Test hand-computed results on synthetic rows, and that quality checks fail on corrupted data."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from reelstar.errors import DataQualityError
from reelstar.jobs import JOBS
from reelstar.plans import checks, gold
from tests.support import collect_sorted, write_tables


def make_movie(tconst, year, runtime, genres, name="film"):
    return (tconst, "movie", name, name, "0", year, None, runtime, genres)


NOON = datetime(2024, 1, 5, 12)
TABLES = {
    "title_basics": [
        make_movie("tt1", "2023", "90", "Drama,Drama"),
        make_movie("tt2", "2023", "\\N", "Comedy,Drama"),
        # Deduplication keeps the tt3 row that sorts first, so its year is 1999, not 2023.
        make_movie("tt3", "2023", "10", "Drama", name="zzz"),
        make_movie("tt3", "1999", "120", "Drama"),
        make_movie("tt4", None, "60", "Horror"),
        ("tt5", "tvSeries", "show", "show", "0", "2000", None, None, None),
    ],
    "name_basics": [
        (f"nm{number}", f"p{number}", None, None, None, None) for number in (1, 2, 3)
    ],
    "title_ratings": [
        ("tt2", "8.0", "1000"),
        ("tt1", "8.0", "1000"),
        ("tt3", "9.5", "5000"),
        ("tt4", "160000000000", None),
        ("tt404", "1.0", "9"),
    ],
    "title_crew": [
        ("tt1", "nm1,nm1", "nm3"),
        ("tt2", "nm1", "nm2"),
        ("tt3", "nm1,nm404", None),
    ],
    "title_principals": [
        ("tt1", "1", "nm2", "actor", "b", None),
        ("tt1", "2", "nm2", "ACTOR", "a", None),
        ("tt1", "3", "nm1", "actor", "a", None),
        ("tt1", "4", "nm404", "actor", "c", None),
        ("tt2", "1", "nm2", "actress", "n/a", None),
        ("tt3", "1", "nm2", "actor", None, None),
    ],
    "rating_readings": [
        ("tt4", rating, "5", NOON, NOON) for rating in ("160000000000", "2.0", "2.0")
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by_hand"), **TABLES)


def test_fiscal_periods_and_holidays(spark, folder, tmp_path):
    holidays_path = tmp_path / "holidays.csv"
    holidays_path.write_text("date,name\n2024-10-01,Reel Day\n2024-10-01,Star Day\n")
    dates_df = JOBS["date_dimension"](
        spark, folder, first_fiscal_month=10, holidays=str(holidays_path)
    )
    boundary_df = dates_df.filter("date_key BETWEEN 20240930 AND 20241001").select(
        dates_df.columns[-5:]
    )
    assert collect_sorted(boundary_df) == [
        (2024, 4, 12, None, False),
        (2025, 1, 1, "Reel Day", True),
    ]


def test_fiscal_year_starting_in_january_matches_calendar_year(spark, folder):
    holidays = [
        (date(2024, 6, 1), "b"),
        (date(2024, 6, 1), "Z"),
        (date(1999, 1, 1), "outside"),
    ]
    dates_df = JOBS["fiscal_holiday_calendar"](
        spark, folder, None, 1, holidays, "plain_year"
    )
    assert collect_sorted(dates_df.filter("is_holiday")) == [
        (20240601, True, "Z", 2024, 2, 6)
    ]
    periods_match = (
        "fiscal_year = calendar_year AND fiscal_quarter = quarter_number "
        "AND fiscal_period = month_number"
    )
    assert (
        spark.table("plain_year.gold_dim_date").filter(periods_match).count()
        == dates_df.count()
        == 366
    )


def test_missing_silver_row_fails_row_count_reconciliation(spark, own_lake):
    own_lake.revise("silver_title_crew", own_lake.read("silver_title_crew").offset(1))
    failed_df = checks.check_row_conservation(spark, own_lake.root).filter(
        "status = 'FAIL'"
    )
    missing_counts_df = failed_df.selectExpr(
        "dataset", "bronze_rows - rejected_rows - silver_rows"
    )
    assert collect_sorted(missing_counts_df) == [("title_crew", 1)]


def test_codes_in_the_wrong_case_are_counted(spark, own_lake):
    akas_df = own_lake.read("silver_title_akas")
    invalid_regions_df = akas_df.limit(2).withColumn("region_code", lit("us"))
    invalid_languages_df = akas_df.limit(3).withColumn("language_code", lit("EN"))
    expected = [(akas_df.count() + 5, 2, 3)]
    own_lake.revise(
        "silver_title_akas",
        akas_df.union(invalid_regions_df).union(invalid_languages_df),
    )
    assert collect_sorted(checks.check_code_case(spark, own_lake.root)) == expected


def test_code_dimension_requires_exactly_one_unknown_member(built_lake):
    regions_df = built_lake.read("gold_dim_region")
    for invalid_df in (
        regions_df.filter("region_key > 0"),
        regions_df.union(regions_df),
    ):
        with pytest.raises(DataQualityError, match="exactly one unknown member"):
            gold.inspect_table("dim_region", invalid_df)
