import pyarrow.parquet as pq

from reelstar.plans import warehouse
from reelstar.sources.lake import Lake


def test_sequential_keys_compress_well_in_lake_and_warehouse(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    roles_df = spark.range(100_000, numPartitions=1).selectExpr(
        "id AS crew_key", "'a' AS crew_role"
    )
    lake.overwrite("roles", roles_df)
    warehouse.load_table(
        lake, warehouse.create_tables(lake), "dim_crew", lake.read("roles")
    )
    for table_dir in ("roles", "warehouse/dim_crew"):
        (file,) = (tmp_path / table_dir).glob("*.parquet")
        assert pq.read_metadata(file).num_rows == 100_000
        assert file.stat().st_size < 200_000
