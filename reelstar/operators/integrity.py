"""Row count, primary key and referential integrity checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    isnull,
    lit,
    pmod,
)
from pyspark.sql.types import DecimalType, IntegralType

from reelstar.functions.measures import total, verdict
from reelstar.operators.constraints import TableSpec
from reelstar.operators.frames import union_all, summary_rows
from reelstar.operators.keys import count_keys_by_side


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def check_integrity(
    tables: Mapping[str, DataFrame],
    specs: Mapping[str, TableSpec],
    expected_counts: Mapping[str, int],
) -> DataFrame:
    """Check row counts, primary keys and foreign keys, reporting failures without raising.

    Each primary key is aggregated together with the foreign keys that reference it, so all its
    checks share one shuffle and heavily referenced keys add no extra cost.
    """
    checks = union_all(
        _build_table_checks(name, tables, specs, expected_counts[name])
        for name in specs
    )
    return checks.withColumn("status", verdict(col("observed") == col("expected")))


def _has_integer_keys(keys: DataFrame) -> bool:
    dtype = keys.schema[0].dataType
    return isinstance(dtype, IntegralType) or (
        isinstance(dtype, DecimalType) and dtype.scale == 0
    )


def _key_bitmaps(keys: DataFrame) -> DataFrame:
    """Return a row count (`own`) and bitmap (`present`) per 64-value bucket starting at `key`."""
    bit_position = pmod("number", lit(64))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), bit_position.cast("int")
    )
    buckets = keys.toDF("number").groupBy((col("number") - bit_position).alias("key"))
    return buckets.agg(count("*").alias("own"), bit_or(bit_mask).alias("present"))


def _build_table_checks(
    table_name: str,
    tables: Mapping[str, DataFrame],
    specs: Mapping[str, TableSpec],
    expected_count: int,
) -> DataFrame:
    foreign_keys = {
        f"{spec.name}_{field.name}": (spec.name, field.name)
        for spec in specs.values()
        for field in spec.foreign_keys
        if field.refers_to == table_name
    }
    sides = {"own": (table_name, specs[table_name].key)} | foreign_keys
    keys = {side: tables[table].select(key) for side, (table, key) in sides.items()}

    pk_count, is_null = col("own"), isnull("key")
    pk_exists = ~is_null & (pk_count > 0)
    if not foreign_keys and _has_integer_keys(keys["own"]):
        key_counts = _key_bitmaps(keys["own"])
        distinct_count = total(bit_count("present"))
    else:
        key_counts = count_keys_by_side(keys)
        distinct_count = count_if(pk_exists)
    checks = [
        ("row_count", table_name, "", total(pk_count), expected_count),
        ("duplicate_pks", table_name, "", total(pk_count) - distinct_count, 0),
        ("null_pks", table_name, "", total(pk_count, is_null), 0),
        *(
            ("orphans", *foreign_keys[side], total(col(side), ~pk_exists), 0)
            for side in foreign_keys
        ),
    ]
    columns = ("check_name", "table_name", "column_name", "observed", "expected")
    results = summary_rows(key_counts, (dict(zip(columns, check)) for check in checks))
    return results.withColumn("expected", col("expected").cast("bigint"))
