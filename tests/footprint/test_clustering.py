import pyarrow.parquet as pq
import pytest

from reelstar.operators.layout import cluster_by_range, file_ranges
from tests.support import assert_rows, final_plan


@pytest.mark.parametrize(("length", "shuffled"), [(100, False), (150, True)])
def test_clustering_shuffles_only_when_file_ranges_overlap(
    spark, tmp_path, length, shuffled
):
    source = str(tmp_path / "stored rows")
    target = tmp_path / "clustered"
    for offset in (0, 100, 200):
        descending_df = spark.range(offset + length, offset, -1, numPartitions=1)
        descending_df.selectExpr("id", f"id + {offset} * 10 AS key").write.mode(
            "append"
        ).parquet(source)
    source_df = spark.read.parquet(source)
    clustered_df = cluster_by_range(source_df, ["id"], "key")
    clustered_df.write.parquet(str(target))

    output_df = spark.read.parquet(str(target))
    assert_rows(output_df, source_df)
    assert file_ranges(output_df, ["id"]).filter("overlaps").isEmpty()
    ids_per_file = [
        pq.read_table(file)["id"].to_pylist() for file in target.glob("*.parquet")
    ]
    assert len(ids_per_file) >= 3 and all(ids == sorted(ids) for ids in ids_per_file)
    assert ("Exchange" in final_plan(clustered_df)) == shuffled
