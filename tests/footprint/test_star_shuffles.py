"""How often a build moves texts, on rows that are made up for the tests."""

import pytest

from reelstar.operators import keys
from reelstar.plans import gold
from tests.support import DuckDBReference, write_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    credits = [
        (f"tt{i % 410}", str(i % 3), f"nm{i * 7 % 320 if i % 4 else 1}", "actor")
        for i in range(4000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("repeats"),
        title_basics=[(f"tt{i % 400}", "movie", f"Title {i % 7}") for i in range(900)],
        name_basics=[(f"nm{i % 300}", f"Name {i % 7}") for i in range(700)],
        title_principals=[
            *credits,
            *credits[:50],
            ("tt1", None, "nm2"),
            ("tt1", "1", None),
        ],
    )


@pytest.fixture(autouse=True)
def several_ranges(monkeypatch):
    monkeypatch.setattr(gold, "partitions_for", lambda *_: 6)


@pytest.fixture
def shuffled_columns(monkeypatch):
    """Capture the input columns of each shuffle before the latest surrogate key assignment."""
    shuffle_inputs, materialize = [], keys.materialize

    def materialize_spy(df):
        explain = df.sparkSession._jvm.PythonSQLUtils.explainString
        lines = explain(df._jdf.queryExecution(), "formatted").splitlines()
        shuffle_inputs[:] = [
            lines[i + 1] for i, line in enumerate(lines) if ") Exchange" in line
        ]
        return materialize(df)

    monkeypatch.setattr(keys, "materialize", materialize_spy)
    return shuffle_inputs


def test_skewed_person_key_is_deduplicated_before_shuffle(
    spark, tmp_path, numbering_plans
):
    people = [(f"nm{i if i < 50 else 7}", f"Name {i % 9}") for i in range(8000)]
    input_dir = write_tables(tmp_path, name_basics=people)
    DuckDBReference(input_dir).check(
        "gold_dim_name", gold.gold_dim_name(spark, input_dir)
    )
    assert "row_number(), 1, Partial" in numbering_plans[-1].rpartition("Exchange")[2]
