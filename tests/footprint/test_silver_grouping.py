"""Tests for writing cleaned credits to the Silver layer, using synthetic data."""

from reelstar.plans import silver
from reelstar.sources.lake import Lake
from tests.support import write_tables


def test_constant_audit_columns_are_added_after_the_shuffle(
    spark, tmp_path, monkeypatch
):
    shuffled_columns, grouped = [], silver.grouped

    def grouped_spy(df, column):
        shuffled_columns.extend(df.columns)
        return grouped(df, column)

    monkeypatch.setattr(silver, "grouped", grouped_spy)
    input_dir = write_tables(tmp_path, title_principals=[("tt1", "1", "nm1")])
    lake = Lake(spark)
    assert silver.silver_title_principals(spark, input_dir, lake.root).count() == 1
    audit_columns = ["ingestion_timestamp", "source_file", "source_table", "loaded_by"]
    assert lake.read("silver_title_principals").columns[6:] == audit_columns
    assert shuffled_columns[6:] == ["source_file"]
