from datetime import datetime

import pytest

from reelstar.cli import build_parser, main
from reelstar.jobs import JOBS
from reelstar.sources.lake import Lake
from tests.support import collect_sorted, settings


@pytest.fixture(autouse=True)
def own_time_zone(spark):
    """Restore the session time zone so the CLI's UTC setting does not leak into other tests."""
    conf_key = "spark.sql.session.timeZone"
    with settings(spark, {conf_key: spark.conf.get(conf_key)}):
        yield


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_job_writes_tables_with_given_run_time(spark, data_dir, tmp_path, capsys):
    main(
        [
            "source_profile",
            data_dir,
            "--lake-dir",
            str(tmp_path),
            "--run-time",
            "2024-05-06",
        ]
    )
    assert "cardinality_pct" in capsys.readouterr().out
    counts = collect_sorted(Lake(spark, str(tmp_path)).read("source_row_counts"))
    expected_count = spark.read.parquet(f"{data_dir}/name_basics.parquet").count()
    assert len(counts) == 7
    assert counts[0] == (
        "name_basics",
        "name.basics.tsv",
        expected_count,
        datetime(2024, 5, 6),
    )
