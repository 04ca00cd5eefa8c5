"""Limits of columns, on overlong values that are made up for the test."""

from reelstar.plans import catalogue
from reelstar.plans.checks import check_column_limits
from tests.support import collect_sorted, write_tables


def test_looks_up_only_credits_exceeding_column_limits(spark, tmp_path, monkeypatch):
    lookup_counts = []
    keep_known = catalogue.keep_known

    def keep_known_spy(df, **keys):
        if "job" in df.columns:
            lookup_counts.append(df.count())
        return keep_known(df, **keys)

    monkeypatch.setattr(catalogue, "keep_known", keep_known_spy)
    oversized_rows = [
        (title, "1", "nm1", "actor", "x" * 1001) for title in ("tt1", "tt1", "tt404")
    ]
    input_dir = write_tables(
        tmp_path,
        title_basics=[("tt1",), ("tt1",)],
        name_basics=[
            ("nm1", "A"),
            ("nm1", "z" * 501),
            ("nm2", "a" * 501),
            ("nm2", "Z"),
        ],
        title_principals=oversized_rows
        + [("tt1", str(ordering), "nm1", "actor") for ordering in range(50)],
    )
    violations_df = check_column_limits(spark, input_dir).filter("violations > 0")
    assert collect_sorted(violations_df.select("column_name", "violations")) == [
        ("job", 2),
        ("primary_name", 1),
    ]
    assert lookup_counts == [3]
