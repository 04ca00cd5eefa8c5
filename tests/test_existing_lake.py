"""Test that jobs on a populated lake do not mix data from different runs or revert merges."""

import pytest
from reelstar.plans import gold, incremental, serving
from reelstar.plans.refresh import resume_refresh
from reelstar.sources.tables import read_table
from tests.support import assert_rows


@pytest.fixture
def lines(spark, data_dir):
    return read_table(spark, data_dir, "refresh_lines")


@pytest.mark.parametrize("from_stored_silver", [False, True])
def test_fact_rebuild_preserves_merged_history(
    spark, data_dir, own_lake, lines, from_stored_silver
):
    titles_record = incremental.merge_titles(own_lake, lines)
    ratings_record = own_lake.require("gold_fact_title_ratings")
    path_args = [own_lake.root] if from_stored_silver else [data_dir, own_lake.root]
    assert (
        gold.gold_fact_title_ratings(spark, *path_args).count()
        >= ratings_record.findings["row_count"]
    )
    assert own_lake.require("gold_fact_title_ratings").build != ratings_record.build
    assert own_lake.require("gold_dim_title") == titles_record


def test_fact_with_stale_surrogate_keys_is_rebuilt(
    spark, data_dir, built_lake, own_lake
):
    gold.gold_dim_title(spark, data_dir, own_lake.root)
    assert not own_lake.holds("gold_fact_episodes")
    gold.build_star(spark, data_dir, own_lake.root, ["fact_episodes"], keep_stored=True)
    assert_rows(
        own_lake.read("gold_fact_episodes"), built_lake.read("gold_fact_episodes")
    )


def test_view_reflects_successive_merges_without_republishing(spark, own_lake, lines):
    view = f"{serving.publish_views(own_lake)}.v_dim_title"
    counts = set()
    for batch_df in (lines.limit(0), lines.filter("snapshot_at < '2024-02-01'"), lines):
        counts.add(incremental.merge_titles(own_lake, batch_df).findings["row_count"])
        assert spark.table(view).count() == max(counts)
    assert len(counts) == 3
