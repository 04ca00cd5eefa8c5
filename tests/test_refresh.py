import pytest
from pyspark.sql.functions import col, when

from reelstar.errors import DataQualityError, MissingTableError
from reelstar.plans import checks, gold, silver
from reelstar.plans.refresh import full_refresh, refresh, resume_refresh
from reelstar.run import INITIAL_LOAD
from reelstar.sources.lake import Lake
from reelstar.sources.tables import SOURCES, read_table
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import (
    LARGE_DATA_SETTINGS,
    collect_sorted,
    settings,
    write_source_files,
    write_tables,
)


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_tsv_refresh_records_source_file_names_in_silver(spark, data_dir, tmp_path):
    lake = refresh(
        spark,
        write_source_files(tmp_path, data_dir),
        run=INITIAL_LOAD,
        file_format="tsv",
    )
    crew_df = lake.read("silver_title_crew")
    assert collect_sorted(crew_df.select(crew_df.columns[3:]).distinct()) == [
        (INITIAL_LOAD.at, "title.crew.tsv", "bronze_title_crew", INITIAL_LOAD.user)
    ]


def test_credits_are_colocated_by_title(spark, data_dir):
    lake = Lake(spark)
    with settings(spark, LARGE_DATA_SETTINGS):
        silver.silver_title_principals(spark, data_dir, lake.root)
    silver_df = lake.read("silver_title_principals")
    title_files = collect_sorted(
        silver_df.select("tconst", "_metadata.file_path").distinct()
    )
    assert len({file for _, file in title_files}) > 1
    assert len(title_files) == len({tconst for tconst, _ in title_files})


def test_large_input_splits_only_skewed_title_across_files(spark, tmp_path):
    title = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 1000).cast("string"))
    columns = [title, *[col("id").cast("string")] * 5]
    credits_df = spark.range(30_000, numPartitions=8).select(columns)
    credits_df = credits_df.toDF(*SOURCES["title_principals"].columns)
    credits_df.write.parquet(str(tmp_path / "title_principals.parquet"))
    lake = Lake(spark)
    aqe_prefix = "spark.sql.adaptive."
    size_keys = ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")
    with settings(spark, {aqe_prefix + name: "4k" for name in size_keys}):
        silver.silver_title_principals(spark, str(tmp_path), lake.root)
    title_files_df = lake.read("silver_title_principals").select(
        "tconst", "_metadata.file_path"
    )
    split_titles_df = (
        title_files_df.distinct().groupBy("tconst").count().filter("count > 1")
    )
    assert collect_sorted(split_titles_df) == [("hot", 8)]


def test_silver_write_fails_on_row_count_mismatch(spark, data_dir):
    lake = Lake(spark)
    crew_df = read_table(spark, data_dir, "title_crew")
    with pytest.raises(DataQualityError, match="rejected"):
        silver.write_silver_table(
            lake,
            crew_df,
            "title_crew",
            silver.SourceCounts(crew_df.count(), rejected=0),
        )
    with pytest.raises(MissingTableError):
        lake.read("silver_title_crew")


def test_reject_log_is_empty_for_valid_sources(spark, tmp_path):
    lake = Lake(spark)
    source_dir = write_tables(tmp_path, title_crew=[("tt1", None, None)])
    assert silver.silver_reject_log(spark, source_dir, lake.root).collect() == []
    assert lake.part_names(silver.REJECT_LOG) == []


@pytest.mark.parametrize("ratings", [[], [("tt404", "5.0", "5")]])
def test_load_fails_on_empty_gold_table(spark, tmp_path, ratings):
    source_dir = write_tables(
        tmp_path, title_basics=EDGE_CASE_ROWS["title_basics"], title_ratings=ratings
    )
    with pytest.raises(DataQualityError, match="gold_fact_title_ratings is empty"):
        gold.gold_fact_title_ratings(spark, source_dir)


def test_row_bounds_check_fails_on_empty_table(spark, tmp_path):
    with pytest.raises(DataQualityError, match="dim_title"):
        checks.check_row_bounds(spark, write_tables(tmp_path))
