import os
import shutil
from urllib.parse import urlparse

import pytest

from reelstar.plans.refresh import refresh
from reelstar.run import INITIAL_LOAD
from reelstar.session import build_session
from reelstar.sources.lake import Lake
from reelstar.sources.tables import SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import DuckDBReference, read_table_rows, write_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create a session in a DST time zone, since results must not depend on the time zone."""
    return build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path to a dataset large enough to evaluate estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def data_dir(spark, tmp_path_factory):
    """Write the smallest dataset plus edge-case rows and return its path."""
    base_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    tables = {
        name: read_table_rows(base_dir, name) + EDGE_CASE_ROWS.get(name, [])
        for name in SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("catalogue"), **tables)


@pytest.fixture(scope="session")
def definitions(data_dir):
    return DuckDBReference(data_dir)


@pytest.fixture(scope="session")
def built_lake(spark, data_dir):
    """Build a shared, fully refreshed lake. Tests must not modify its tables."""
    return refresh(spark, data_dir, run=INITIAL_LOAD)


@pytest.fixture(scope="session")
def copy_of(spark, tmp_path_factory):
    def copy_lake(lake):
        target = tmp_path_factory.mktemp("copy") / "lake"
        return Lake(spark, str(shutil.copytree(urlparse(lake.root).path, target)))

    return copy_lake


@pytest.fixture
def own_lake(copy_of, built_lake):
    """Return an isolated copy of the refreshed lake that a test can modify."""
    return copy_of(built_lake)
