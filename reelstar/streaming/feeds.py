"""Helpers for opening file streams, processing micro-batches and replaying archived data."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelstar.functions.times import timestamp_literal
from reelstar.operators.frames import measure
from reelstar.sources.lake import Lake
from reelstar.sources.tables import SCHEMAS

# Approximate input size of each micro-batch when processing a backlog.
BATCH_BYTES = 64 * 1024**3


def open_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at `path` using the input table's declared schema."""
    if files_per_batch:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    else:
        rate_limit = {"maxBytesPerTrigger": BATCH_BYTES}
    # File streams require a directory or glob. Braces turn a single file name into a glob.
    parent, _, name = path.rpartition("/")
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(**rate_limit)
        .parquet(f"{parent}/{{{name}}}")
    )


def process_available_batches(
    lake: Lake,
    job_name: str,
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Call `handler` on each micro-batch since the job's last checkpoint in this lake, then stop.

    A failed batch is replayed with the same batch ID and rows. Jobs name their output parts after
    that ID, which makes writes idempotent and gives exactly-once semantics.
    """
    query = (
        stream_df.writeStream.foreachBatch(handler)
        .option("checkpointLocation", lake.path(f"stream_progress/{job_name}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def batch_part_name(batch_id: int) -> str:
    """Return the table part name for a batch, zero-padded so names sort in batch order."""
    return f"batch-{batch_id:012d}"


def split_by_arrival_window(
    archive_df: DataFrame, num_windows: int
) -> Iterator[DataFrame]:
    """Split an archive into equal-duration `received_at` windows for replay, oldest first."""
    stats = measure(archive_df, first=F.min("received_at"), last=F.max("received_at"))
    if not stats["row_count"]:
        return
    window_duration = (stats["last"] - stats["first"]) / num_windows
    boundaries = [
        stats["first"] + window_duration * index for index in range(1, num_windows)
    ]
    received_at = col("received_at")
    for start, end in pairwise([stats["first"], *boundaries, None]):
        window_df = archive_df.filter(received_at >= timestamp_literal(start))
        yield (
            window_df.filter(received_at < timestamp_literal(end)) if end else window_df
        )
