from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelstar.errors import DataQualityError
from reelstar.functions.times import OPEN_END, timestamp_literal
from reelstar.operators.constraints import Field, TableSpec
from reelstar.operators.frames import measure
from reelstar.operators.integrity import check_integrity
from reelstar.operators.layout import file_ranges
from reelstar.plans import export, serving, warehouse
from reelstar.plans.model import STAR
from reelstar.sources.lake import Lake
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    make_df,
    collect_sorted,
    settings,
)


@pytest.mark.parametrize(
    ("rows", "files"),
    [(0, 1), (1_000_000, 1), (1_000_001, 2), (10_000_001, 4), (50_000_001, 10)],
)
def test_file_count_follows_row_count_tiers(rows, files):
    assert export.get_file_count(rows) == files


def test_file_count_exceeds_top_tier_only_with_max_rows_per_file():
    assert export.get_file_count(10**12 + 1) == 10
    assert export.get_file_count(10**12 + 1, max_rows_per_file=10**7) == 100_001


def test_load_matches_columns_by_name_fills_defaults_and_rejects_invalid_rows(spark):
    lake, now = Lake(spark), datetime(2024, 1, 1)
    namespace = warehouse.create_tables(lake)
    rows = [
        ("fits", "nm1", "1", now),
        ("x" * 500 + " ", None, "2", now),
        ("big", "nm3", "9" * 11, now),
    ]
    schema = "PRIMARY_NAME string, nconst string, name_key string, modified_date timestamp_ntz"

    for _ in range(2):
        load_counts = warehouse.load_table(
            lake, namespace, "dim_name", make_df(spark, rows, schema)
        )

    loaded_df = spark.table(f"{namespace}.dim_name")
    assert load_counts == warehouse.LoadCounts(exported_rows=3, refused_rows=2)
    assert collect_sorted(loaded_df) == [
        (1, "nm1", "fits", -9999, -9999, now, None, None)
    ]
    assert dict(loaded_df.dtypes)["name_key"] == "decimal(10,0)"
    assert (
        spark.catalog.getTable(f"{namespace}.dim_name").description
        == STAR["dim_name"].comment
    )
    assert collect_sorted(
        lake.read(warehouse.rejects_table("dim_name")).select("broken_rules")
    ) == [
        ("name_key:max_digits",),
        ("nconst:not_null,primary_name:max_length",),
    ]

    warehouse.load_table(lake, namespace, "dim_name", make_df(spark, rows[:1], schema))
    assert lake.read(warehouse.rejects_table("dim_name")).isEmpty()


def test_key_overflow_fails_load_until_precision_is_increased(
    spark, own_lake, tmp_path
):
    export_dir = str(tmp_path / "export")
    key_offset = 9 * 10**18
    roles_df = own_lake.read("gold_dim_crew").withColumn(
        "crew_key", col("crew_key") + key_offset
    )
    own_lake.revise("gold_dim_crew", roles_df, measure)
    export.export_star(own_lake, export_dir)
    namespace = warehouse.create_tables(own_lake)

    with pytest.raises(DataQualityError, match="dim_crew has no room for its crew_key"):
        warehouse.load_export(own_lake, export_dir)
    assert not list((tmp_path / "lake").glob("warehouse/*/*.parquet"))

    warehouse.load_export(own_lake, export_dir, key_digits=19)
    assert ("dim_crew", 2, 0, 2, 2 * key_offset + 3) in collect_sorted(
        warehouse.control_totals(own_lake)
    )

    # Validation reads the existing tables without reloading them.
    spark.sql(
        f"INSERT INTO {namespace}.dim_crew (crew_key, crew_role) VALUES ({key_offset + 1}, 'twin')"
    )
    checks = collect_sorted(warehouse.warehouse_validation(spark, own_lake.root))
    assert ("duplicate_pks", "dim_crew", "", 1, 0, "FAIL") in checks


def test_overlong_user_name_fails_load_instead_of_rejecting_rows(built_lake):
    roles_df = built_lake.read("gold_dim_crew").withColumn("loaded_by", lit("x" * 201))
    with pytest.raises(DataQualityError, match="loaded_by"):
        warehouse.check_column_widths(roles_df, STAR["dim_crew"])


def test_each_integrity_check_fails_on_invalid_tables(spark):
    primary_key = Field("id", "int")
    foreign_key = Field("of", "int", refers_to="parent")
    specs = {
        "parent": TableSpec("parent", "", (primary_key,)),
        "child": TableSpec("child", "", (primary_key, foreign_key)),
    }
    tables = {
        "parent": make_df(spark, [(1,), (1,), (1,), (None,)], "id int"),
        "child": make_df(spark, [(1, 1), (2, 2), (3, 2), (4, None)], "id int, of int"),
    }
    assert collect_sorted(
        check_integrity(tables, specs, {"parent": 5, "child": 4})
    ) == [
        ("duplicate_pks", "child", "", 0, 0, "PASS"),
        ("duplicate_pks", "parent", "", 3, 0, "FAIL"),
        ("null_pks", "child", "", 0, 0, "PASS"),
        ("null_pks", "parent", "", 1, 0, "FAIL"),
        ("orphans", "child", "of", 3, 0, "FAIL"),
        ("row_count", "child", "", 4, 4, "PASS"),
        ("row_count", "parent", "", 4, 5, "FAIL"),
    ]


def test_clustered_files_do_not_overlap_and_keep_all_rows(
    spark, data_dir, built_lake, own_lake
):
    with settings(spark, LARGE_DATA_SETTINGS):
        layouts = warehouse.warehouse_cluster_tables(
            spark, data_dir, own_lake.root
        ).collect()
    assert len(layouts) == 7
    for layout in layouts:
        table, columns = f"gold_{layout.table_name}", layout.cluster_columns.split(",")
        original_rows = built_lake.read(table).collect()
        leading_values = [row[columns[0]] for row in original_rows]
        assert layout[2:5] == (
            len(original_rows),
            min(leading_values),
            max(leading_values),
        )
        assert layout.file_count > 1 and layout.overlapping_files == 0
        assert own_lake.require(table).findings["cluster_columns"] == columns
        assert_rows(own_lake.read(table), original_rows)


def test_file_ranges_sharing_only_a_boundary_do_not_overlap(spark, tmp_path):
    for low, high in [(0, 5), (5, 5), (5, 9), (10, 30), (12, 13), (20, 20)]:
        spark.range(low, high + 1, numPartitions=1).write.mode("append").parquet(
            str(tmp_path)
        )
    ranges_df = file_ranges(spark.read.parquet(str(tmp_path)), ["id"])
    assert collect_sorted(ranges_df.filter("overlaps").select("low.id")) == [
        (10,),
        (12,),
        (20,),
    ]


def test_views_truncate_timestamps_to_milliseconds_and_reflect_table_revisions(
    spark, own_lake
):
    serving.publish_views(own_lake)
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 59, 999_999)
    titles_df = own_lake.read("gold_dim_title").withColumn(
        "modified_date", timestamp_literal(dst_gap_time)
    )
    own_lake.revise("gold_dim_title", titles_df)

    view_df = spark.table(f"{serving.publish_views(own_lake)}.v_dim_title")

    assert view_df.dtypes == titles_df.dtypes
    timestamps_df = view_df.select("modified_date", "end_date").distinct()
    assert collect_sorted(timestamps_df) == [
        (dst_gap_time.replace(microsecond=999_000), OPEN_END)
    ]
    assert (
        own_lake.read("gold_dim_title").agg(F.max("modified_date")).first()[0]
        == dst_gap_time
    )
