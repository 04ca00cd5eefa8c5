"""Test the single-pass SCD merges against a row-by-row reference, and the jobs that use them."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelstar.errors import DataQualityError
from reelstar.functions.times import OPEN_END
from reelstar.operators import history
from reelstar.plans import incremental
from reelstar.plans.gold import build_star
from reelstar.plans.refresh import resume_refresh
from reelstar.reports.credits import title_crew_listing
from reelstar.reports.titles import title_genres
from reelstar.run import Run
from reelstar.sources.lake import Lake
from reelstar.sources.tables import SCHEMAS, read_table
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    make_df,
    collect_sorted,
    settings,
)

HISTORY = history.HistorySpec("id", tracked=("size",), corrected=("name",))
VERSION_SCHEMA = (
    "key bigint, id int, size int, name string, effective_date timestamp_ntz, "
    "end_date timestamp_ntz, is_current boolean, created_date timestamp_ntz, "
    "modified_date timestamp_ntz"
)
OBSERVATION_SCHEMA = "snapshot_at timestamp_ntz, id int, size int, name string"
DAYS = [datetime(2024, 1, day) for day in range(1, 8)]


def make_observations():
    rng = random.Random(7)
    return [
        (
            day,
            natural_key,
            rng.choice([1, 1, 2, None]),
            rng.choice(["a", "a", "b", None]),
        )
        for day in DAYS
        for natural_key in range(60)
        if rng.random() < 0.5
    ]


def reference_versions(rows):
    versions, current_by_key = [], {}
    for snapshot_at, natural_key, size, name in sorted(rows, key=lambda row: row[:2]):
        previous = current_by_key.get(natural_key)
        if previous is None or previous["size"] != size:
            if previous:
                previous.update(end=snapshot_at, current=False, modified=snapshot_at)
            current_by_key[natural_key] = {
                "key": len(versions) + 1,
                "id": natural_key,
                "size": size,
                "name": name,
                "effective": snapshot_at,
                "end": OPEN_END,
                "current": True,
                "created": previous["created"] if previous else snapshot_at,
                "modified": snapshot_at,
            }
            versions.append(current_by_key[natural_key])
        elif previous["name"] != name:
            previous.update(name=name, modified=snapshot_at)
    return [tuple(version.values()) for version in versions]


@pytest.mark.parametrize(("stored_days", "from_day"), [(0, 0), (3, 3), (3, 0), (7, 6)])
def test_merge_matches_applying_snapshots_sequentially(spark, stored_days, from_day):
    rows = make_observations()
    target_rows = reference_versions(
        [row for row in rows if row[0] in DAYS[:stored_days]]
    )
    updates_df = make_df(
        spark, [row for row in rows if row[0] in DAYS[from_day:]], OBSERVATION_SCHEMA
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        merged_df = history.merge_history(
            make_df(spark, target_rows, VERSION_SCHEMA), updates_df, HISTORY, "key", {}
        )
        assert_rows(merged_df, reference_versions(rows))


def test_flags_gaps_overlaps_and_duplicate_or_missing_current_versions(spark):
    day1, day2, day3 = DAYS[:3]
    periods = {
        "sound": [(day1, day2, False), (day2, OPEN_END, True)],
        "gap": [(day1, day2, False), (day3, OPEN_END, True)],
        "overlap": [(day1, day3, False), (day2, OPEN_END, True)],
        "two current": [(day1, day2, True), (day2, OPEN_END, True)],
        "none current": [(day1, day2, False)],
    }
    versions_df = make_df(
        spark,
        [(name, *period) for name in periods for period in periods[name]],
        "id string, effective_date timestamp_ntz, end_date timestamp_ntz, is_current boolean",
    )
    invalid_df = history.flag_invalid_versions(versions_df, "id").filter("is_faulty")
    assert {row.id for row in invalid_df.collect()} == set(periods) - {"sound"}


def test_upsert_skips_stale_updates_and_sets_audit_columns_only_on_changed_rows(spark):
    target_rows = [
        (1, 5, 0, "old", DAYS[2], "first"),
        (2, 5, 0, "twin", DAYS[2], "first"),
    ]
    target_rows += [(7, 6, 0, "kept", DAYS[2], "first")]
    updates = [
        (DAYS[4], 5, None, "new"),
        (DAYS[3], 5, 3, "passing"),
        (DAYS[1], 6, 1, "stale"),
    ]
    updates += [(DAYS[3], 9, 1, "a"), (DAYS[5], 9, 2, "b"), (DAYS[4], 8, 1, "c")]
    schema = "key bigint, id int, size int, name string, modified_date timestamp_ntz, user string"
    result_df = history.upsert(
        make_df(spark, target_rows, schema),
        make_df(spark, updates, OBSERVATION_SCHEMA),
        ["id"],
        "key",
        {"user": lit("second")},
    )
    assert collect_sorted(result_df) == [
        (1, 5, None, "new", DAYS[4], "second"),
        (2, 5, None, "new", DAYS[4], "second"),
        (7, 6, 0, "kept", DAYS[2], "first"),
        (8, 9, 2, "b", DAYS[5], "second"),
        (9, 8, 1, "c", DAYS[4], "second"),
    ]


@pytest.fixture
def lines(spark, data_dir):
    return read_table(spark, data_dir, "refresh_lines")


@pytest.mark.parametrize(
    ("merge", "table"),
    [
        (incremental.merge_titles, "gold_dim_title"),
        (incremental.upsert_people, "gold_dim_name"),
        (incremental.upsert_credits, "gold_dim_principals"),
    ],
)
def test_reapplying_latest_snapshot_is_idempotent(spark, own_lake, lines, merge, table):
    version = merge(own_lake, lines).version
    rows_before = collect_sorted(own_lake.read(table))
    latest_df = lines.filter(
        col("snapshot_at") == lines.agg(F.max("snapshot_at")).scalar()
    )
    assert merge(Lake(spark, own_lake.root), latest_df).version == version
    assert collect_sorted(own_lake.read(table)) == rows_before


def test_genres_for_new_title_are_inserted_once(spark, own_lake):
    text = "tt0\tmovie\tNew\tNew\t0\t2024\t\\N\t90\tDrama,Unheard"
    line_df = make_df(
        spark, [(1, 2, "title.basics.tsv", *DAYS[1:3], text)], SCHEMAS["refresh_lines"]
    )
    for _ in range(2):
        incremental.merge_titles(own_lake, line_df)
    assert_rows(
        title_genres(spark, own_lake.root, "tt0"), [("tt0", "New", "Drama,Unheard", 2)]
    )
    assert own_lake.require("gold_bridge_title_genre").version == 2


def test_dropped_credit_lines_are_counted(own_lake, lines):
    record = incremental.upsert_credits(own_lake, lines.filter("file_id = 906"))
    assert record.findings["dropped_lines"] == 2


def test_merge_failing_validation_is_not_committed(own_lake, lines, monkeypatch):
    rows_before = collect_sorted(own_lake.read("gold_dim_title"))
    monkeypatch.setattr(
        history, "merge_history", lambda titles_df, *_: titles_df.union(titles_df)
    )
    with pytest.raises(DataQualityError, match="gaps or overlaps"):
        incremental.merge_titles(own_lake, lines)
    assert collect_sorted(own_lake.read("gold_dim_title")) == rows_before


def test_snapshots_older_than_initial_load_are_ignored(spark, data_dir, lines):
    lake = build_star(
        spark, data_dir, tables=["dim_name"], run=Run(datetime(2025, 1, 1))
    )
    rows_before = collect_sorted(lake.read("gold_dim_name"))
    incremental.upsert_people(Lake(spark, lake.root), lines)
    assert collect_sorted(lake.read("gold_dim_name")) == rows_before


def test_resuming_completed_refresh_preserves_merged_history(
    spark, data_dir, own_lake, lines
):
    incremental.merge_titles(own_lake, lines)
    tables = ("bronze_title_basics", "gold_dim_title")
    records_before = list(map(own_lake.require, tables))
    resume_refresh(spark, data_dir, own_lake.root)
    assert list(map(own_lake.require, tables)) == records_before


def test_reports_resolve_foreign_keys_to_current_values_after_merge(
    spark, own_lake, lines, definitions
):
    assert incremental.merge_titles(own_lake, lines).findings["closed_versions"] > 0
    versions = definitions.rows(
        "title_history_merge", "tconst, primary_title, is_current"
    )
    current_titles = {
        tconst: name for tconst, name, is_current in versions if is_current
    }
    expected = [
        (t, current_titles[t], *rest)
        for t, _, *rest in definitions.rows("title_crew_listing")
    ]
    assert_rows(title_crew_listing(spark, own_lake.root), expected)
