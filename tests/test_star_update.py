"""The incremental refresh, lineage and the weekly fact, on rows that are made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql.functions import expr, lit

from reelstar.errors import DataQualityError
from reelstar.operators.frames import measure
from reelstar.plans import gold, incremental, star_update
from reelstar.plans.lineage import gold_row_lineage
from reelstar.plans.model import STAR
from reelstar.plans.refresh import resume_refresh
from reelstar.plans.status import read_status
from reelstar.plans.weekly_ratings import rating_weekly_snapshot
from reelstar.reports.titles import title_overview, title_overview_after_merge
from reelstar.sources.lake import Lake
from reelstar.sources.tables import SCHEMAS, read_table
from tests.odd_rows import FEB_12, JAN_15, JAN_29, make_line, make_title_line
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    make_df,
    collect_sorted,
    settings,
    write_tables,
)

INITIAL_LOAD_TIME = datetime(2024, 1, 1)


def get_table_records(lake, tables=STAR):
    return [lake.require(gold.gold_table(table)) for table in tables]


@pytest.fixture(scope="module")
def updated(spark, data_dir, copy_of, built_lake):
    """Return a lake with the later snapshots applied in two non-overlapping incremental batches."""
    lake = copy_of(built_lake)
    lines_df = read_table(spark, data_dir, "refresh_lines")
    before_cutoff = expr("snapshot_at < TIMESTAMP_NTZ '2024-02-01'")
    for batch_df in (lines_df.filter(before_cutoff), lines_df.filter(~before_cutoff)):
        star_update.update_star(Lake(spark, lake.root), batch_df)
    return lake


@pytest.mark.parametrize(
    "table", ["dim_principals", "bridge_title_genre", "fact_episodes"]
)
def test_rebuild_restores_only_target_table_from_stored_rows(
    spark, copy_of, updated, table
):
    lake = copy_of(updated)
    name = gold.gold_table(table)
    other_tables = [other for other in STAR if other != table]
    value_columns = STAR[table].columns[1:-2]
    lake.revise(name, lake.read(name).limit(1), measure)
    star_update.rebuild_table(spark, lake.root, table)
    assert_rows(
        lake.read(name).select(value_columns), updated.read(name).select(value_columns)
    )
    assert get_table_records(lake, other_tables) == get_table_records(
        updated, other_tables
    )


def test_standalone_fact_job_references_current_dimension_versions(
    spark, copy_of, updated
):
    lake = copy_of(updated)
    ratings_df = gold.gold_fact_title_ratings(spark, lake.root)
    assert_rows(
        ratings_df, updated.read("gold_fact_title_ratings").select(ratings_df.columns)
    )
    assert not read_status(lake).is_intact(lake)


def test_title_only_merge_after_refresh_preserves_links(spark, copy_of, updated):
    lake = copy_of(updated)
    runtime_update = make_title_line(
        990, 2, datetime(2024, 9, 1), "tt9", "renamed", "12"
    )
    incremental.merge_titles(
        lake, make_df(spark, [runtime_update], SCHEMAS["refresh_lines"])
    )
    assert lake.read("gold_dim_title").filter("tconst = 'tt9'").count() == 3
    assert_rows(title_overview(spark, lake.root), title_overview(spark, updated.root))


def test_foreign_key_to_expired_version_fails_key_check(copy_of, updated):
    lake = copy_of(updated)
    expired_key = (
        lake.read("gold_dim_title")
        .filter("NOT is_current")
        .select("title_key")
        .first()[0]
    )
    ratings_df = lake.read("gold_fact_title_ratings").withColumn(
        "title_key", lit(expired_key)
    )
    lake.revise("gold_fact_title_ratings", ratings_df, measure)
    with pytest.raises(DataQualityError, match="orphans.*fact_title_ratings"):
        star_update.check_keys(lake)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write source tables for a film renamed on 15 January, with a new version on Monday, 29 January."""
    credit = ("self", "\\N", "\\N")
    return write_tables(
        tmp_path_factory.mktemp("film"),
        title_basics=[
            ("tt1", "movie", "Old", "Old", "0", "2023", None, "90", "Comedy")
        ],
        name_basics=[("nm1", "A", None, None, "actor", None)],
        title_principals=[("tt1", "1", "nm1", "actor", None, None)],
        refresh_lines=[
            make_title_line(1, 2, JAN_15, "tt1", "new", "90", received_at=FEB_12),
            make_title_line(2, 3, JAN_15, "tt1", "New", "90"),
            make_title_line(2, 2, JAN_15, "tt1", "Outvoted", "90"),
            make_title_line(3, 2, JAN_29, "tt1", "New", "95"),
            make_title_line(4, 2, FEB_12, "tt1", "New", "95"),
            make_line(
                5, 2, "name.basics", JAN_15, "nm2", "B", "", "", "grip,grip,grip", ""
            ),
            make_line(6, 2, "name.basics", JAN_29, "nm1", "A", "", "", "", ""),
            make_line(7, 2, "title.principals", JAN_29, "tt1", "2", "nm2", *credit),
            make_line(7, 3, "title.principals", JAN_29, "tt1", "3", "nm1", *credit),
        ],
        rating_readings=[
            ("tt1", "5.0", "10", datetime(2023, 12, 31, 23, 59, 59), FEB_12),
            ("tt1", "6.0", "9", JAN_15, JAN_15),
            ("tt1", "7.0", "8", JAN_15, JAN_29),
            ("tt1", "7.5", "20", JAN_29, JAN_29),
            ("tt404", "1.0", "1", FEB_12, FEB_12),
        ],
    )


def test_lineage_references_first_delivery_of_latest_change(spark, folder, tmp_path):
    for _ in range(2):
        lineage_df = gold_row_lineage(spark, folder, str(tmp_path))
        assert collect_sorted(lineage_df.drop("source_file", "received_at")) == [
            ("gold_dim_name", 1, JAN_29, 6, 2),
            ("gold_dim_name", 2, JAN_15, 5, 2),
            ("gold_dim_principals", 1, INITIAL_LOAD_TIME, None, None),
            ("gold_dim_principals", 2, JAN_29, 7, 3),
            ("gold_dim_title", 1, JAN_15, 2, 3),
            ("gold_dim_title", 2, JAN_29, 3, 2),
        ]


def test_merge_replaces_links_with_latest_list(spark, folder, tmp_path):
    links_df = incremental.genre_profession_merge(spark, folder, str(tmp_path))
    assert collect_sorted(links_df.drop("table_name")) == [
        ("nm2", 2, "grip", None, 0),
        ("nm2", 2, "grip", None, 1),
        ("tt1", 2, "Drama", 0, None),
    ]
    genres_df = (
        Lake(spark, str(tmp_path))
        .read("gold_dim_genre")
        .select("genre_key", "genre_name")
    )
    assert collect_sorted(genres_df) == [(1, "Comedy"), (2, "Drama")]


def test_weekly_snapshot_forward_fills_and_uses_version_as_of_week_end(spark, folder):
    with settings(spark, LARGE_DATA_SETTINGS):
        weekly_rows = collect_sorted(rating_weekly_snapshot(spark, folder))
    assert weekly_rows == [
        ("tt1", 20231231, None, 5.0, 10, None, False),
        ("tt1", 20240107, 1, 5.0, 10, 0, True),
        ("tt1", 20240114, 1, 5.0, 10, 0, True),
        ("tt1", 20240121, 1, 7.0, 8, -2, False),
        ("tt1", 20240128, 1, 7.0, 8, 0, True),
        ("tt1", 20240204, 2, 7.5, 20, 12, False),
    ]
