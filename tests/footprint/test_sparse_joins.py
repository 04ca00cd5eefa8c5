import pytest
from pyspark.sql.functions import col, lit, nullif

from reelstar.operators import sparse_joins
from reelstar.session import stage
from tests.support import assert_rows


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_sparse_lookup_shuffles_only_candidate_rows(spark, monkeypatch, how):
    lookup_counts, lookup = [], sparse_joins.lookup

    def lookup_spy(df, *args):
        lookup_counts.append(df.count())
        return lookup(df, *args)

    monkeypatch.setattr(sparse_joins, "lookup", lookup_spy)
    source_df = spark.range(20_000).select(
        nullif(col("id") % 10_000, lit(7)).alias("key"), "id"
    )
    changes_df = stage(
        spark.range(0, 11_000, 20).selectExpr("int(id) AS key", "-id AS change")
    )
    result_df = sparse_joins.lookup_sparse(source_df, changes_df, "key", how)
    assert_rows(result_df, source_df.join(changes_df, "key", how))
    assert lookup_counts[0] < 4000


def test_filter_false_positive_rate_stays_low_for_compressible_changes(
    spark, monkeypatch
):
    monkeypatch.setattr(sparse_joins, "lookup", lambda df, *_: df)
    source_df = spark.range(200_000, numPartitions=1).selectExpr(
        "id DIV 500 AS a", "id % 500 AS b"
    )
    changes_df = stage(source_df.filter("b % 10 = 0"))
    candidates_df = sparse_joins.lookup_sparse(
        source_df, changes_df, ["a", "b"], "left_semi"
    )
    assert 20_000 <= candidates_df.count() < 24_000
