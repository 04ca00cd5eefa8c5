import pyarrow.parquet as pq
import pytest

from reelstar.operators.layout import partition_for_files
from reelstar.session import stage
from tests.support import assert_rows, final_plan, make_df


@pytest.mark.parametrize(
    ("odd_keys", "shuffled"), [([], False), ([10**9], True), ([None], True)]
)
def test_file_partitioning_avoids_shuffle_for_uniform_keys(
    spark, tmp_path, odd_keys, shuffled
):
    source_df = stage(
        make_df(spark, [(key,) for key in [*range(1, 1001), *odd_keys]], "key bigint")
    )
    partitioned_df = partition_for_files(source_df, 4, "key")
    partitioned_df.write.parquet(str(tmp_path / "out"))
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("out/*.parquet")
    ]
    assert len(row_counts) == 4 and min(row_counts) > 200
    assert_rows(spark.read.parquet(str(tmp_path / "out")), source_df)
    assert ("Exchange" in final_plan(partitioned_df)) == shuffled
