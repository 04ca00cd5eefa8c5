"""Spark session configuration and the shared directory for checkpoints and scratch tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Applied only when not already set on the session.
SQL_DEFAULTS = {
    # A hot key may hold a third of a table. Split skewed partitions early, even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Rows may be whole documents, and Arrow batches are held off-heap in both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}

# Settings that must be in place before a session starts.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("reelstar")
    if master:
        builder = builder.master(master)
    return apply_session_defaults(
        builder.config(map={**STARTUP_DEFAULTS, **(settings or {})}).getOrCreate()
    )


def apply_session_defaults(spark: SparkSession) -> SparkSession:
    """Apply the SQL defaults the jobs rely on, without overriding explicit settings."""
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may fall back to a temporary folder; a cluster has to name one.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path.rstrip("/") + "/" not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelstar-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so it survives executor loss.

    Partitioning and row order within each partition are preserved exactly.
    """
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the shared directory and read it back.

    Spark knows a table's actual size, so it can broadcast a small one. A checkpoint inherits its
    source plan's size estimate, and in a loop those estimates compound until planning stalls.
    """
    path = new_scratch_path(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Stage `df` and count its rows, or only those matching `condition`, during the write."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    return (
        stage(df.observe(observation, count_expr.alias("rows"))),
        observation.get["rows"],
    )
