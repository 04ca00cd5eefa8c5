"""Helpers for running this library's Python functions on Arrow data in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from reelstar.session import new_scratch_path
from reelstar.sources.files import HadoopFiles

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call `func` once per partition with that partition's Arrow record batches."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    _distribute_library(df.sparkSession.sparkContext)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to each `key` group. The caller must ensure each group fits in one task."""

    def process_group(table: pa.Table) -> pa.Table:
        result = func(table)
        _release_memory()
        return result

    _distribute_library(df.sparkSession.sparkContext)
    return df.groupBy(key).applyInArrow(process_group, schema)


def _release_memory() -> None:
    # Python workers are reused across tasks, and Arrow's memory pool counts against the executor.
    pa.default_memory_pool().release_unused()


@cache
def _distribute_library(context: SparkContext) -> None:
    """Make the library importable on the executors, whether or not it is installed there."""
    package = Path(__file__).parents[1]
    spark = SparkSession.active()
    if (
        not package.is_dir()
    ):  # Imported from an archive, which Spark already distributes.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    path = new_scratch_path(spark, package.name) + ".zip"
    HadoopFiles(spark).publish(path, buffer.getvalue())
    context.addPyFile(path)
