"""Keys of credits, on rows that are made up for the tests."""

import pytest

from reelstar.plans import gold
from tests.support import collect_sorted, write_tables


@pytest.mark.parametrize("hot", [[], ["tt2"]])
def test_resolves_credit_title_keys_during_sort(
    spark, tmp_path, monkeypatch, numbering_plans, hot
):
    titles = sorted(f"tt{index}" for index in range(40))
    credits = [
        (title, ordering, "nm1") for title in titles for ordering in ("2", None, "2")
    ]
    orphans = [("tt10x", "1", "nm1"), ("tt2", "1", "nm404"), ("a", "1", "nm404")]
    input_dir = write_tables(
        tmp_path,
        title_basics=[(title,) for title in titles],
        name_basics=[("nm1",)],
        title_principals=orphans + credits[::-1],
    )
    monkeypatch.setattr(gold, "hot_keys", lambda df, columns: {"tconst": hot})
    monkeypatch.setattr(gold, "partitions_for", lambda *_: 5)
    lake = gold.build_star(spark, input_dir, tables=["dim_principals"])

    principals_df = lake.read("gold_dim_principals").select(
        "principal_key", "title_key", "ordering"
    )
    expected_rows = [
        (title_key, ordering) for title_key in range(1, 41) for ordering in (None, 2, 2)
    ]
    assert collect_sorted(principals_df) == [
        (key, *row) for key, row in enumerate(expected_rows, 1)
    ]
    findings = lake.require("gold_dim_principals").findings
    assert (findings["title_not_found"], findings["person_not_found"]) == (2, 2)
    assert ("hashpartitioning(tconst" in numbering_plans[-1]) == bool(hot)
