"""Parse raw strings into typed values, with one missing-value sentinel per type."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    substring,
    trim,
    when,
)

# Sentinels for missing integers and strings.
MISSING_NUMBER = -9999
UNKNOWN = "Unknown"

# The null marker used in source files, and all missing-value markers (case-insensitive).
NULL_MARKER = "\\N"
MISSING_MARKERS = ("", "none", NULL_MARKER)

# Stricter than Spark's casts, which also accept tabs, exponents and literals such as NaN.
_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"


def null_if_empty(cell: Column) -> Column:
    """Convert empty strings and exact null markers to null, as a file reader would."""
    return when(~cell.isin("", NULL_MARKER), cell)


def matches_any(cell: Column, *words: str) -> Column:
    """Check whether the value equals any of the ASCII `words`, ignoring case and outer spaces."""
    text = trim(cell)
    within_max_length = octet_length(text) <= max(map(len, words))
    return within_max_length & lower(text).isin(*(word.lower() for word in words))


def is_missing(cell: Column, also: Sequence[str] = ()) -> Column:
    """Check whether the value is null or a missing-value marker, including any in `also`."""
    return cell.isNull() | matches_any(cell, *MISSING_MARKERS, *also)


def text_or_unknown(
    cell: Column,
    case: Callable[[Column], Column] | None = None,
    also: Sequence[str] = (),
) -> Column:
    """Trim the text and apply the optional `case` function, or return `Unknown` if missing."""
    text = trim(cell)
    return when(is_missing(cell, also), UNKNOWN).otherwise(case(text) if case else text)


def is_number(cell: Column) -> Column:
    """Check whether the value is a plain decimal number, allowing surrounding spaces."""
    # Spaces, signs and digits all sort before ":", so most non-numeric text skips the regex.
    return (cell < ":") & cell.rlike(_DECIMAL)


def number_or_null(cell: Column, kind: str = "double") -> Column:
    """Parse a decimal number as type `kind`, returning null if invalid."""
    return when(is_number(cell), cell.try_cast(kind))


def integer_or_null(cell: Column, kind: str = "int") -> Column:
    """Parse an integer, returning null if it is invalid or overflows type `kind`."""
    return when(cell.rlike(_INTEGER), cell.try_cast(kind))


def integer_or_sentinel(cell: Column) -> Column:
    """Parse an integer, defaulting to the -9999 sentinel."""
    return coalesce(integer_or_null(cell), lit(MISSING_NUMBER))


def flag_or_zero(cell: Column) -> Column:
    """Parse an integer flag, defaulting to 0."""
    return coalesce(integer_or_null(cell), lit(0))


def strip_json_brackets(text: Column) -> Column:
    """Strip one leading `["` and one trailing `"]` without parsing the JSON."""
    prefix_len = when(text.startswith('["'), 2).otherwise(0)
    remaining_len = length(text) - prefix_len
    suffix_len = when(text.endswith('"]') & (remaining_len >= 2), 2).otherwise(0)
    return substring(text, prefix_len + 1, remaining_len - suffix_len)


def null_if_missing_number(col_name: str) -> Column:
    """Replace the sentinel in an integer column with null so that aggregates skip it."""
    return nullif(col(col_name), lit(MISSING_NUMBER))


def null_if_unknown(col_name: str) -> Column:
    """Replace the sentinel in a string column with null so that aggregates skip it."""
    return nullif(col(col_name), lit(UNKNOWN))
