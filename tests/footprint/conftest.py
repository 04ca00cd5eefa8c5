import pytest

from reelstar.operators import keys
from tests.support import LARGE_DATA_SETTINGS, settings


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def numbering_plans(monkeypatch):
    """Capture the physical plan of each DataFrame assigned surrogate keys during a test."""
    plans, materialize = [], keys.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(keys, "materialize", materialize_spy)
    return plans
