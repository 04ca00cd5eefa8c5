"""Timestamp helpers. All values are timezone-naive UTC, so the session time zone has no effect."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    rpad,
    split,
    substring_index,
)

# Sentinel end date for the current version of a record.
OPEN_END = datetime(9999, 12, 31)


def timestamp_literal(dt: datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_text(name: str) -> Column:
    """Format a timestamp column as `yyyy-MM-dd HH:mm:ss` for clients without year 9999 support."""
    return substring_index(col(name).cast("string"), ".", 1).alias(name)


def microseconds_text(timestamp: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss.SSSSSS`."""
    parts = split(timestamp.cast("string"), r"\.")
    fraction = rpad(coalesce(get(parts, 1), lit("")), 6, "0")
    return concat_ws(".", get(parts, 0), fraction)
