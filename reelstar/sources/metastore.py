"""Register Parquet directories in the Spark catalog so SQL can query them by name."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from reelstar.errors import MissingTableError

log = logging.getLogger(__name__)


def sql_string_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(spark: SparkSession, name: str, path: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_string_literal(path)}"
    )


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Create or update external table `name` to read Parquet files recursively from `path`."""
    schema = schema.toNullable()
    location = sql_string_literal(path)
    drop_if_schema_changed(spark, name, schema)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION {location}"
        )


def drop_if_schema_changed(spark: SparkSession, name: str, schema: StructType) -> None:
    """Drop an external table whose columns differ from `schema`. Its data files are retained."""
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "EXTERNAL"
    ):
        existing_columns = [
            (column.name, column.dataType) for column in spark.catalog.listColumns(name)
        ]
        if existing_columns != [
            (field.name, field.dataType.simpleString()) for field in schema
        ]:
            spark.sql(f"DROP TABLE {name}")


def require_in_catalog(
    spark: SparkSession, kind: str, namespace: str, names: Iterable[str]
) -> None:
    """Log the `TABLES` or `VIEWS` in a namespace and raise if any of `names` is missing."""
    existing = {row[1] for row in spark.sql(f"SHOW {kind} IN {namespace}").collect()}
    log.info("%s in %s: %s", kind.lower(), namespace, ", ".join(sorted(existing)))
    if missing := set(names) - existing:
        raise MissingTableError(f"{namespace} lacks {', '.join(sorted(missing))}")
