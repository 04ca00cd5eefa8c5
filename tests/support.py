"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import csv
import math
import re
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelstar.definitions import build_query
from reelstar.sources.tables import CODE_LISTS, SCHEMAS, SOURCES


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables as Parquet and return the folder. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def write_source_files(folder: Path, data_dir: str) -> str:
    """Write the input tables in their raw source formats: TSV snapshots and CSV code lists."""
    for name, source in SOURCES.items():
        with open(folder / source.file_name("tsv"), "w", encoding="utf-8") as file:
            for row in [source.columns.values(), *read_table_rows(data_dir, name)]:
                cells = (
                    "\\N" if cell is None else re.sub("[\t\r\n]", " ", cell)
                    for cell in row
                )
                print(*cells, sep="\t", file=file)
    for name, source in CODE_LISTS.items():
        with open(
            folder / source.file_name("csv"), "w", encoding="utf-8", newline=""
        ) as file:
            csv.writer(file).writerows(
                [source.columns.values(), *read_table_rows(data_dir, name)]
            )
    return str(folder)


def _sort_key(row: tuple) -> tuple:
    values = (round(value, 6) if isinstance(value, float) else value for value in row)
    return tuple((value is None, 0 if value is None else value) for value in values)


def collect_sorted(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls last."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=_sort_key)


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual = collect_sorted(actual)
    expected = collect_sorted(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_float = isinstance(a, float) and isinstance(b, float)
            assert a == b or (both_float and math.isclose(a, b, abs_tol=1e-12)), (
                actual_row,
                expected_row,
            )


class DuckDBReference:
    """Computes expected results by running the SQL definitions in DuckDB on the input tables."""

    def __init__(self, data_dir: str):
        self.connection = duckdb.connect()
        for name in SCHEMAS:
            self.connection.sql(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )

    def rows(self, name: str, columns: str = "*") -> list[tuple]:
        return self.connection.sql(
            f"SELECT {columns} FROM ({build_query(name)})"
        ).fetchall()

    def check(self, name: str, actual_df: DataFrame) -> None:
        expected = self.connection.sql(build_query(name))
        assert actual_df.columns == list(expected.columns)
        assert_rows(actual_df, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Disable partition coalescing and auto-broadcast joins so small inputs are planned like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
