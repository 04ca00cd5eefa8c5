"""Create, load and validate the typed SQL warehouse, and cluster the star schema for reads."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from reelstar.errors import DataQualityError
from reelstar.functions.measures import total
from reelstar.operators.constraints import NOT_NULL, TableSpec, broken_rules, conform
from reelstar.operators.frames import measure, alias_columns, union_all
from reelstar.operators.integrity import check_integrity
from reelstar.operators.layout import cluster_by_range, file_ranges
from reelstar.plans.export import export_star
from reelstar.plans.gold import build_star, gold_table
from reelstar.plans.model import AUDIT_FIELDS, DEFAULT_PRECISION, STAR
from reelstar.run import run_concurrently
from reelstar.sources.lake import COMPRESSION, Lake
from reelstar.sources.metastore import (
    require_in_catalog,
    drop_if_schema_changed,
    sql_string_literal,
)

log = logging.getLogger(__name__)

# The lake table that holds the control totals of the latest load.
LOAD_TOTALS = "warehouse_load_totals"

CLUSTERED_TABLES = [name for name, spec in STAR.items() if spec.cluster_by]


@dataclass(frozen=True)
class LoadCounts:
    """Exported and rejected row counts for one warehouse table load."""

    exported_rows: int
    refused_rows: int


def create_tables(
    lake: Lake, namespace: str | None = None, key_digits: int = DEFAULT_PRECISION
) -> str:
    """Create the 14 tables with their types, defaults and comments, and return their namespace."""
    namespace = lake.create_namespace("warehouse", namespace)
    for spec in (table.with_key_digits(key_digits) for table in STAR.values()):
        schema_ddl = ", ".join(
            f"{field.name} {field.sized_kind}" for field in spec.fields
        )
        drop_if_schema_changed(
            lake.spark, f"{namespace}.{spec.name}", StructType.fromDDL(schema_ddl)
        )
        column_defs = ", ".join(field.declaration for field in spec.fields)
        lake.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {namespace}.{spec.name} ({column_defs}) USING parquet "
            f"OPTIONS (compression {sql_string_literal(COMPRESSION)}) COMMENT {sql_string_literal(spec.comment)} "
            f"LOCATION {sql_string_literal(lake.path(f'warehouse/{spec.name}'))}"
        )
    require_in_catalog(lake.spark, "TABLES", namespace, STAR)
    return namespace


def rejects_table(table: str) -> str:
    return f"warehouse_refused/{table}"


def check_column_widths(export_df: DataFrame, spec: TableSpec) -> None:
    """Raise if a key or audit value overflows its column. This is a load error, not a bad row."""
    rules = [
        rule for field in (*spec.key_fields, *AUDIT_FIELDS) for rule in field.rules
    ]
    width_checks = {
        rule.column: count_if(rule.broken) for rule in rules if rule.name != NOT_NULL
    }
    violation_counts = measure(conform(export_df, spec), **width_checks)
    if overflow_columns := [
        column for column in width_checks if violation_counts[column]
    ]:
        raise DataQualityError(
            f"{spec.name} has no room for its {', '.join(overflow_columns)}; "
            "load with more key_digits, or build the star under a shorter user name"
        )


def load_table(
    lake: Lake,
    namespace: str,
    table: str,
    export_df: DataFrame,
    key_digits: int = DEFAULT_PRECISION,
) -> LoadCounts:
    """Overwrite a warehouse table. Rows violating a constraint are quarantined, never truncated."""
    spec = STAR[table].with_key_digits(key_digits)
    checked_df = conform(export_df, spec).withColumn(
        "broken_rules", broken_rules(spec.rules)
    )
    is_rejected = col("broken_rules") != ""

    observation = Observation()
    observed_df = checked_df.observe(
        observation,
        count("*").alias("exported_rows"),
        count_if(is_rejected).alias("refused_rows"),
    )
    valid_df = observed_df.filter(~is_rejected).select(spec.columns)
    valid_df.write.insertInto(f"{namespace}.{table}", overwrite=True)

    counts = LoadCounts(**observation.get)
    if counts.refused_rows or lake.record(rejects_table(table)):
        lake.overwrite(rejects_table(table), checked_df.filter(is_rejected))
    return counts


def load_export(
    lake: Lake,
    export_dir: str,
    namespace: str | None = None,
    key_digits: int = DEFAULT_PRECISION,
) -> None:
    """Load every table of an export and write the control totals.

    Nothing is loaded if any table fails the column width check. The load is idempotent.
    """
    spark = lake.spark

    def read_and_check_export(table: str) -> DataFrame:
        df = spark.read.parquet(f"{export_dir}/{table}")
        check_column_widths(df, STAR[table].with_key_digits(key_digits))
        return df

    export_dfs = run_concurrently(spark, STAR, read_and_check_export)
    namespace = create_tables(lake, namespace, key_digits)

    def load_and_summarize(table: str) -> DataFrame:
        counts = load_table(lake, namespace, table, export_dfs[table], key_digits)
        metrics = {
            "table_name": table,
            "exported_rows": lit(counts.exported_rows).cast("bigint"),
            "refused_rows": lit(counts.refused_rows).cast("bigint"),
            "loaded_rows": count("*"),
            "key_sum": total(col(STAR[table].key).cast("decimal(38,0)")),
        }
        return spark.table(f"{namespace}.{table}").agg(*alias_columns(metrics))

    def collect_metrics(written_df: DataFrame) -> dict:
        overflows = count_if(col("key_sum").try_cast("bigint").isNull())
        return measure(written_df, overflows=overflows) | {"key_digits": key_digits}

    lake.overwrite(
        LOAD_TOTALS,
        union_all(run_concurrently(spark, STAR, load_and_summarize).values()),
        collect_metrics,
    )


def validate(
    spark: SparkSession, namespace: str, expected_counts: dict[str, int]
) -> DataFrame:
    """Check the row counts, primary keys and foreign keys of the loaded tables."""
    tables = {table: spark.table(f"{namespace}.{table}") for table in STAR}
    return check_integrity(tables, STAR, expected_counts)


def control_totals(lake: Lake) -> DataFrame:
    """Return the latest load's control totals. `key_sum` stays decimal if it overflows bigint."""
    record = lake.require(LOAD_TOTALS)
    if record.findings["overflows"]:
        log.warning("%d key sums exceed 64 bits", record.findings["overflows"])
        return lake.load([record])
    return lake.load([record]).withColumn("key_sum", col("key_sum").cast("bigint"))


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    namespace: str | None = None,
    key_digits: int = DEFAULT_PRECISION,
    max_rows_per_file: int | None = None,
) -> DataFrame:
    """Export the star schema, load it into the warehouse and return each table's control totals.

    The job fails before loading anything if a key has more than `key_digits` digits.
    """
    lake = build_star(spark, data_dir, lake_dir, keep_stored=True)
    export_star(lake, lake.path("export"), max_rows_per_file=max_rows_per_file)
    load_export(lake, lake.path("export"), namespace, key_digits)
    return control_totals(lake)


def warehouse_validation(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Run all 57 checks on the latest warehouse load, running a load first only if none exists.

    Rejected rows are reported as failures.
    """
    lake = build_star(spark, data_dir, lake_dir, tables=())
    if not lake.holds(LOAD_TOTALS):
        warehouse_load(spark, data_dir, lake.root, namespace)
    namespace = create_tables(
        lake, namespace, lake.require(LOAD_TOTALS).findings["key_digits"]
    )
    export_counts_df = lake.read(LOAD_TOTALS).select("table_name", "exported_rows")
    return validate(spark, namespace, dict(export_counts_df.collect()))


def cluster_table(lake: Lake, table: str) -> None:
    """Rewrite a Gold table sorted by its clustering columns and record them in its metadata."""
    spec = STAR[table]
    record = lake.require(gold_table(table))
    clustered_df = cluster_by_range(lake.load([record]), spec.cluster_by, spec.key)
    layout = {"cluster_columns": list(spec.cluster_by)}
    lake.revise(
        gold_table(table),
        clustered_df,
        lambda df: record.findings | measure(df) | layout,
    )


def warehouse_cluster_tables(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Cluster the large Gold tables for data skipping and return their file layout metrics."""
    lake = build_star(spark, data_dir, lake_dir, CLUSTERED_TABLES, keep_stored=True)
    run_concurrently(spark, CLUSTERED_TABLES, lambda table: cluster_table(lake, table))

    def summarize_layout(table: str) -> DataFrame:
        columns = STAR[table].cluster_by
        metrics = {
            "table_name": table,
            "cluster_columns": ",".join(columns),
            "row_count": total(col("rows")),
            "lowest": F.min(f"low.{columns[0]}").cast("bigint"),
            "highest": F.max(f"high.{columns[0]}").cast("bigint"),
            "file_count": count("*").cast("int"),
            "overlapping_files": count_if("overlaps").cast("int"),
        }
        return file_ranges(lake.read(gold_table(table)), columns).agg(
            *alias_columns(metrics)
        )

    return union_all(map(summarize_layout, CLUSTERED_TABLES))
