"""Parse multi-valued columns: comma-separated lists and JSON arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import from_json, size, split, when

from reelstar.functions.cleansing import UNKNOWN

# Stricter than `from_json`, which accepts numbers, nested arrays, single quotes and trailing text.
_JSON_STRING = r'\s*+"(?:[^"\\]++|\\.)*+"\s*+'
_JSON_STRINGS = rf"\A\s*+\[(?:{_JSON_STRING}(?:,{_JSON_STRING})*+|\s*+)\]\s*+\z"


def split_comma_list(cell: Column) -> Column:
    """Split a comma-separated list without trimming items or dropping blank ones."""
    return split(cell, ",")


def list_length(cell: Column) -> Column:
    """Count the items in a cleaned comma-separated list, returning 0 for `Unknown`."""
    return when(cell == UNKNOWN, 0).otherwise(size(split_comma_list(cell)))


def json_strings(cell: Column) -> Column:
    """Parse a JSON array of strings, returning null for any other input."""
    return from_json(when(cell.rlike(_JSON_STRINGS), cell), "array<string>")
