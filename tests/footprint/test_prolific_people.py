"""The ranking by titles, on rows that are made up for the test."""

import re

from reelstar.reports import people
from tests.support import final_plan, collect_sorted, write_tables


def test_distinct_title_count_uses_fixed_partition_count(spark, tmp_path, monkeypatch):
    input_dir = write_tables(
        tmp_path,
        title_basics=[("tt1",), ("tt2",)],
        name_basics=[("nm1", "A")],
        title_crew=[("tt1", "nm1,nm1", None)],
        title_principals=[
            (title, "1", "nm1", "actor") for title in ("tt1", "tt1", "tt2", "tt3")
        ],
    )
    monkeypatch.setattr(people, "stage", lambda df: df)
    ranking_df = people.prolific_people(spark, input_dir)
    assert collect_sorted(ranking_df) == [
        ("actor", 1, "nm1", "A", 2),
        ("director", 1, "nm1", "A", 1),
    ]
    assert re.search(
        r"\(name_key#\d+, title_key#\d+, 8\), REPARTITION_BY_NUM",
        final_plan(ranking_df),
    )
