"""Grouping stored rows, which are made up for the tests."""

import pyarrow.parquet as pq
import pytest

from reelstar.operators.layout import grouped
from tests.support import make_arrow_table, assert_rows, settings

SCHEMA = "title string, place int"


def write_grouped_and_check(spark, base_dir, monkeypatch, rows_per_file):
    """Group the input rows, verify the written output and return the shuffled row count."""
    for file_index, rows in enumerate(rows_per_file):
        pq.write_table(
            make_arrow_table(rows, SCHEMA), base_dir / f"{file_index}.parquet"
        )
    source_df = spark.read.parquet(str(base_dir))
    shuffled_counts = []
    repartition = type(source_df).repartition

    def repartition_spy(df, *keys):
        shuffled_counts.append(df.count())
        return repartition(df, *keys)

    monkeypatch.setattr(type(source_df), "repartition", repartition_spy)
    # Use one task for all files during the initial scan, and one task per file during the write.
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        grouped_df = grouped(source_df, "title")
    with settings(spark, {"spark.sql.files.minPartitionNum": "8"}):
        grouped_df.write.parquet(str(base_dir / "out"))

    output_per_file = [
        pq.read_table(file).to_pylist() for file in (base_dir / "out").glob("*.parquet")
    ]
    assert_rows(
        [row.values() for rows in output_per_file for row in rows],
        sum(rows_per_file, []),
    )
    run_keys = [
        row["title"]
        for rows in output_per_file
        for index, row in enumerate(rows)
        if index == 0 or rows[index - 1]["title"] != row["title"]
    ]
    assert len(run_keys) == len(set(run_keys))
    return sum(shuffled_counts)


def test_shuffles_only_titles_with_noncontiguous_rows(spark, tmp_path, monkeypatch):
    rows = [(f"tt{title}", ordering) for title in range(1000) for ordering in range(5)]
    noncontiguous_rows = [(None, 1), ("tt7", 0), ("tt900", 9), (None, 1)]
    rows_per_file = [rows[:3002], rows[3002:] + noncontiguous_rows]
    assert (
        19 <= write_grouped_and_check(spark, tmp_path, monkeypatch, rows_per_file) < 250
    )


@pytest.mark.parametrize("titles", [0, 1000])
def test_groups_empty_and_fully_interleaved_input(spark, tmp_path, monkeypatch, titles):
    rows = [
        (f"tt{title}", ordering) for ordering in range(5) for title in range(titles)
    ]
    assert write_grouped_and_check(
        spark, tmp_path, monkeypatch, [rows[:3002], rows[3002:]]
    ) == len(rows)
