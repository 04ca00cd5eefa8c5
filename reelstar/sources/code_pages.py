"""Parse language and region codes from fetched web pages (page_id, url, html)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
)

from reelstar.functions import html
from reelstar.operators.keys import smallest_per_key

# Rules for identifying the pages and validating their entries.
LANGUAGE_URL = "language-codes"
LANGUAGE_TABLE_CLASS = "wikitable"
LANGUAGE_CODE_PATTERN = r"\A[a-z]{2}\z"
FOOTNOTE_PATTERN = r"(?U)\[\d+\]"
REGION_URL = "country-codes"
CURRENT_REGION_ENTRY_PATTERN = r"(?s)\A([a-z]{2}) (.+)\z"
HISTORICAL_REGION_CODE_PATTERN = r"\A[a-z]{4}\z"
MIN_REGION_NAME_LENGTH = 3


def parse_language_codes(pages: DataFrame) -> DataFrame:
    """Return one row per language code, keeping the first entry by page, then by table row."""
    table = html.extract_first_table(col("html"), LANGUAGE_TABLE_CLASS)
    rows = _parse_table_rows(
        _filter_pages_by_topic(pages, LANGUAGE_URL), table, cell_tags="td|th"
    )

    def extract_cell_text(index: int, separator: str) -> Column:
        text = html.text_of(get("cells", index), separator)
        return html.strip(regexp_replace(text, FOOTNOTE_PATTERN, ""))

    entries = rows.filter(col("position") > 0).select(
        "page_id",
        "position",
        extract_cell_text(1, "").alias("language_code"),
        extract_cell_text(0, " ").alias("language_description"),
    )
    is_valid = col("language_code").rlike(LANGUAGE_CODE_PATTERN) & (
        col("language_description") != ""
    )
    return _deduplicate_entries(entries.filter(is_valid), "language_code")


def parse_region_codes(pages: DataFrame) -> DataFrame:
    """Return one row per region, from list items (current) and table rows (historical)."""
    pages = _filter_pages_by_topic(pages, REGION_URL)
    entries = _parse_current_regions(pages).unionByName(
        _parse_historical_regions(pages)
    )
    valid_entries = entries.filter(
        length("region_description") >= MIN_REGION_NAME_LENGTH
    )
    return _deduplicate_entries(valid_entries, "region_code")


def _parse_current_regions(pages: DataFrame) -> DataFrame:
    items = posexplode(html.extract_elements(col("html"), "li", parents="ul|ol"))
    return (
        pages.select("page_id", items.alias("position", "item"))
        .withColumn("item", html.collapse_spaces(html.text_of(col("item"), " ")))
        .filter(col("item").rlike(CURRENT_REGION_ENTRY_PATTERN))
        .select(
            "page_id",
            "position",
            regexp_extract("item", CURRENT_REGION_ENTRY_PATTERN, 1).alias(
                "region_code"
            ),
            regexp_extract("item", CURRENT_REGION_ENTRY_PATTERN, 2).alias(
                "region_description"
            ),
            lit(0).alias("is_historical"),
        )
    )


def _parse_historical_regions(pages: DataFrame) -> DataFrame:
    entries = _parse_table_rows(pages, col("html"), cell_tags="td").select(
        "page_id",
        "position",
        html.text_of(get("cells", 0), "").alias("region_code"),
        html.text_of(get("cells", 1), "").alias("region_description"),
        lit(1).alias("is_historical"),
    )
    return entries.filter(col("region_code").rlike(HISTORICAL_REGION_CODE_PATTERN))


def _filter_pages_by_topic(pages: DataFrame, topic: str) -> DataFrame:
    matching_pages = pages.filter(col("url").contains(topic))
    return matching_pages.select(
        "page_id", html.strip_hidden_content(col("html")).alias("html")
    )


def _parse_table_rows(pages: DataFrame, markup: Column, cell_tags: str) -> DataFrame:
    rows = posexplode(html.extract_elements(markup, "tr", parents="table")).alias(
        "position", "row"
    )
    cells = html.extract_elements(col("row"), cell_tags, parents="tr")
    return (
        pages.select("page_id", rows)
        .withColumn("cells", cells)
        .filter(size("cells") >= 2)
    )


def _deduplicate_entries(entries: DataFrame, code_col: str) -> DataFrame:
    return smallest_per_key(entries, [code_col]).drop("page_id", "position")
