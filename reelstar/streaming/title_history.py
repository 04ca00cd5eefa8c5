"""Maintain SCD Type 2 title history from streamed snapshot lines that may arrive out of order.

A late record can split, shift or remove versions, so history cannot be updated from versions alone.
All observations are retained, and each batch rebuilds history only for the titles it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstar.functions.times import seconds_text
from reelstar.operators.history import build_versions
from reelstar.operators.keys import smallest_per_key
from reelstar.plans.incremental import (
    TITLE_HISTORY,
    read_initial_title_observations,
    get_title_observations,
)
from reelstar.session import stage
from reelstar.sources.lake import Lake
from reelstar.sources.tables import SOURCES, read_table
from reelstar.streaming.feeds import (
    split_by_arrival_window,
    batch_part_name,
    process_available_batches,
    open_stream,
)
from reelstar.streaming.keyed_table import KeyedTable

INBOX_TABLE = "title_history_inbox"


def history_table(lake: Lake) -> KeyedTable:
    return KeyedTable(lake, "title_history", ["tconst"])


def observation_table(lake: Lake) -> KeyedTable:
    return KeyedTable(lake, "title_observations", ["tconst"])


def initialize_history(lake: Lake, observations_df: DataFrame) -> None:
    """Create the first version of each title in the initial load, unless already initialized."""
    observation_table(lake).seed(observations_df)
    initial_df = observation_table(lake).read(before_batch=0)
    history_table(lake).seed(build_versions(initial_df, TITLE_HISTORY))


def update_title_history(lake: Lake, lines_df: DataFrame) -> None:
    """Update the history table from each micro-batch of snapshot lines."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = stage(get_title_observations(batch_df))
        affected_df = (
            observation_table(lake)
            .matching(batch_id, incoming_df)
            .unionByName(incoming_df)
        )
        observations_df = stage(
            smallest_per_key(affected_df, ["tconst", "snapshot_at"])
        )
        observation_table(lake).upsert(batch_id, observations_df)
        history_table(lake).upsert(
            batch_id, build_versions(observations_df, TITLE_HISTORY)
        )

    process_available_batches(lake, "title_history", lines_df, process_batch)


def read_history(lake: Lake) -> DataFrame:
    """Return all versions, numbered per title, with effective and end dates as strings."""
    versions_df = history_table(lake).read()
    value_columns = [
        column for column in versions_df.columns if column in TITLE_HISTORY.values
    ]
    date_columns = map(seconds_text, ("effective_date", "end_date"))
    return versions_df.select(
        "tconst", "version_number", *value_columns, *date_columns, "is_current"
    )


def stream_title_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Backfill title history by replaying archived lines in arrival order.

    The stream stops after each batch and resumes from its checkpoint for the next. A rerun first
    completes any failed batch, then replays only the lines not yet written to the inbox table.
    """
    lake = Lake(spark, lake_dir)
    initialize_history(lake, read_initial_title_observations(spark, data_dir))

    def process_inbox() -> None:
        update_title_history(
            lake, open_stream(spark, lake.path(f"{INBOX_TABLE}/*"), "refresh_lines")
        )

    lines_df = read_table(spark, data_dir, "refresh_lines")
    lines_df = lines_df.filter(
        lines_df["source_file"] == SOURCES["title_basics"].file_name()
    )
    if inbox_parts := lake.parts(INBOX_TABLE):
        process_inbox()
        pending_df = lines_df.join(
            lake.load(inbox_parts.values()), ["file_id", "line_no"], "left_anti"
        )
        lines_df = stage(pending_df)
    for batch_id, window_df in enumerate(
        split_by_arrival_window(lines_df, batches), len(inbox_parts)
    ):
        lake.append(INBOX_TABLE, batch_part_name(batch_id), window_df)
        process_inbox()
    return read_history(lake)
