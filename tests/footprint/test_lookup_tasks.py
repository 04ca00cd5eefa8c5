from pyspark.sql.functions import count, lit, spark_partition_id

from reelstar.operators.joins import lookup_salted
from tests.support import settings


def test_large_lookup_partitions_are_not_coalesced(spark):
    source_df = spark.range(8000)
    lookup_df = spark.range(4000).withColumn("found", lit(True))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        joined_df = lookup_salted(source_df, {"id": lookup_df}, "left")
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), count("found"))
            .collect()
        )
    assert sum(match_count for _, _, match_count in partition_stats) == 4000
    assert max(row_count for _, row_count, _ in partition_stats) < 1500
