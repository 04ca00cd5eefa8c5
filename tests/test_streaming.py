"""Check that streaming results are unaffected by out-of-order data, small batches and crash recovery."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from reelstar.plans.incremental import read_initial_title_observations
from reelstar.sources.lake import Lake
from reelstar.sources.ranged_parts import ValueRange
from reelstar.sources.tables import SCHEMAS
from reelstar.streaming import title_history
from reelstar.streaming.feeds import open_stream
from reelstar.streaming.keyed_table import KeyedTable
from tests.support import (
    make_arrow_table,
    assert_rows,
    final_plan,
    make_df,
    collect_sorted,
    read_table_rows,
)


def deliver_in_batches(data_dir, table, inbox_dir):
    """Write the table's rows in random order to three files in `inbox_dir`, yielding after each."""
    rows = read_table_rows(data_dir, table)
    random.Random(5).shuffle(rows)
    inbox_dir.mkdir()
    for index in range(3):
        pq.write_table(
            make_arrow_table(rows[index::3], SCHEMAS[table]),
            inbox_dir / f"{index}.parquet",
        )
        yield index


def crash_after_first_write(monkeypatch, run_job):
    original_append = Lake.append

    def append_and_crash(lake, table, part, *args, **kwargs):
        record = original_append(lake, table, part, *args, **kwargs)
        if part.startswith("batch") and table != title_history.INBOX_TABLE:
            raise OSError("a failure made up for the test")
        return record

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Lake, "append", append_and_crash)
        run_job()


def test_late_arriving_lines_correct_title_history(
    spark, data_dir, definitions, tmp_path, monkeypatch
):
    lake, inbox_dir = Lake(spark), tmp_path / "inbox"
    title_history.initialize_history(
        lake, read_initial_title_observations(spark, data_dir)
    )
    list(deliver_in_batches(data_dir, "refresh_lines", inbox_dir))

    def run_job():
        lines_df = open_stream(
            spark, str(inbox_dir), "refresh_lines", files_per_batch=1
        )
        title_history.update_title_history(lake, lines_df)

    crash_after_first_write(monkeypatch, run_job)
    run_job()
    assert len(lake.parts("title_history")) == 4
    definitions.check("stream_title_history", title_history.read_history(lake))


def test_history_job_is_idempotent(spark, data_dir, definitions, tmp_path, monkeypatch):
    def run_job():
        return title_history.stream_title_history(
            spark, data_dir, str(tmp_path), batches=2
        )

    crash_after_first_write(monkeypatch, run_job)
    run_job()
    files = set(tmp_path.rglob("*.parquet"))
    definitions.check("stream_title_history", run_job())
    assert set(tmp_path.rglob("*.parquet")) == files

    lake = Lake(spark, str(tmp_path))
    lines = read_table_rows(data_dir, "refresh_lines")
    inbox_df = lake.load(lake.parts(title_history.INBOX_TABLE).values())
    assert_rows(inbox_df, [line for line in lines if line[2] == "title.basics.tsv"])


def test_small_batches_avoid_full_table_scan_and_rewrite(spark):
    lake = Lake(spark)
    table = KeyedTable(lake, "counts", ["key"], max_changes=2)
    table.seed(spark.range(400_000).selectExpr("id AS key", "0L AS n"))
    for batch_id in range(4):
        batch_df = make_df(spark, [(7, 1), (batch_id, 1)], "key bigint, n bigint")
        table.accumulate(batch_id, batch_df, F.sum("n").alias("n"))
    assert collect_sorted(table.read().filter("n > 0")) == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (7, 4),
    ]
    row_counts = [part.findings["row_count"] for part in lake.parts("counts").values()]
    assert row_counts == [400_000, 2, 2, 4, 2]
    plan = final_plan(table.matching(4, batch_df))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("PushedFilters: [In(key" in scan for scan in scans)


def test_parts_outside_batch_range_are_pruned(spark, monkeypatch):
    lake, opened_parts = Lake(spark), []
    for batch_id, value_range in enumerate(
        [ValueRange(-5, 3), ValueRange(4, 9), ValueRange(10, 10)]
    ):
        lake.append("log", value_range.part_name(f"batch-{batch_id}"), spark.range(1))
    monkeypatch.setattr(lake, "part", lambda table, name: opened_parts.append(name))
    ValueRange(9, 20).parts_in(lake, "log")
    assert opened_parts == ["batch-1_4_9", "batch-2_10_10"]


def test_keyed_table_reads_are_consistent_across_compactions(spark):
    lake, schema = Lake(spark), "key int, value int"
    table = KeyedTable(lake, "pairs", ["key"], max_changes=2)
    expected = [(key, -1) for key in range(4)]
    table.seed(make_df(spark, expected, schema))
    for batch_id, key in enumerate([0, 0, 1, 9, 1]):
        updates, previous_rows = [(key, batch_id), (key, batch_id + 100)], expected
        expected = sorted([row for row in previous_rows if row[0] != key] + updates)
        table.upsert(batch_id, make_df(spark, updates, schema))
        assert collect_sorted(table.read()) == expected
        assert collect_sorted(table.read(before_batch=batch_id)) == previous_rows
    full_snapshot_flags = [
        part.findings["whole"] for part in lake.parts("pairs").values()
    ]
    assert full_snapshot_flags == [True, False, False, True, False, False]
