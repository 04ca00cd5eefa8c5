import os

import duckdb
import pytest

from reelstar.definitions import build_query
from reelstar.session import stage
from tests.llm import support


@pytest.fixture(scope="session")
def corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that stages `{doc_id: text}` with the edge cases of `support.make_documents_df`."""
    return lambda texts: stage(support.make_documents_df(spark, texts))


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents({})


@pytest.fixture(scope="session")
def defined_rows(corpus_dir):
    """Return a function that runs a job's SQL definition on the smallest corpus and sorts the rows."""
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
    return lambda job_name: sorted(connection.sql(build_query(job_name)).fetchall())
