"""People and kinds of credit per title, on rows that are made up for the test."""

from reelstar.reports.credits import crew_diversity
from tests.support import final_plan, collect_sorted, write_tables


def test_multiple_distinct_counts_avoid_expand(spark, tmp_path):
    credits = [
        ("nm1", "actor"),
        ("nm1", "actor"),
        ("nm1", "self"),
        ("nm2", "actor"),
        ("nm9", "grip"),
    ]
    input_dir = write_tables(
        tmp_path,
        title_basics=[("tt1", "movie", "One"), ("tt2", "movie", "Two")],
        name_basics=[("nm1",), ("nm2",)],
        title_principals=[
            ("tt2", "1", "nm1", None),
            *(("tt1", "1", *credit) for credit in credits),
        ],
    )
    report_df = crew_diversity(spark, input_dir)
    assert collect_sorted(report_df) == [
        ("tt1", "One", 4, 2, 2),
        ("tt2", "Two", 1, 1, 0),
    ]
    assert "Expand" not in final_plan(report_df)
