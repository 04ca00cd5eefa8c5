"""Extract flat lists and tables from HTML. Nested elements of the same type are not supported."""

from __future__ import annotations

from html import unescape

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lit,
    pandas_udf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
)

# Matches everything between a tag's name and its closing bracket; quoted values may contain ">".
_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
_TAG = rf"<[a-zA-Z/!?]{_ATTRIBUTES}>"
_HIDDEN = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>"


def strip_hidden_content(page: Column) -> Column:
    """Replace each comment, script and style block with an empty tag."""
    return regexp_replace(page, _HIDDEN, "<!>")


def extract_elements(markup: Column, tags: str, parents: str) -> Column:
    """Extract the inner HTML of each element matching the `tags` regex, in document order.

    An element with no closing tag ends at its next sibling or when one of its `parents` closes.
    """
    end = rf"</?(?:{tags})[\s>]|</(?:{parents})[\s>]|\z"
    pattern = rf"(?is)<(?:{tags})(?=[\s>]){_ATTRIBUTES}>(.*?)(?={end})"
    return regexp_extract_all(markup, lit(pattern), 1)


def extract_first_table(page: Column, css_class: str) -> Column:
    """Return the inner HTML of the first table with `css_class`, or an empty string if none."""
    quoted = rf"""["'](?:[^"'>]*\s)?(?-i:{css_class})(?:\s[^"'>]*)?["']"""
    unquoted = rf"(?-i:{css_class})(?=[\s>])"
    start_tag = (
        rf"<table(?=\s)[^>]*?\sclass\s*=\s*(?:{quoted}|{unquoted}){_ATTRIBUTES}>"
    )
    return regexp_extract(page, rf"(?is){start_tag}(.*?)(?:</table\s*>|\z)", 1)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    return regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def collapse_spaces(text: Column) -> Column:
    """Collapse each run of Unicode whitespace into a single space."""
    return regexp_replace(text, r"(?U)\s+", " ")


def decode_entities(texts: Column) -> Column:
    """Decode HTML5 entities in an array of strings. Uses a UDF because Spark has no built-in."""

    def decode(arrays):
        return arrays.map(
            lambda values: [unescape(value) for value in values], na_action="ignore"
        )

    return pandas_udf(decode, "array<string>")(texts)


def text_of(markup: Column, separator: str) -> Column:
    """Decode and strip the text between tags, then join the non-empty parts with `separator`."""
    text_nodes = transform(decode_entities(split(markup, _TAG)), strip)
    return array_join(array_remove(text_nodes, ""), separator)
