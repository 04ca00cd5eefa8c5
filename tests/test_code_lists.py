"""Test regex-based extraction of language and region codes against a reference HTML parser."""

import csv
import re
from html.parser import HTMLParser

from reelstar.jobs import JOBS
from reelstar.plans import code_lists
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import (
    DuckDBReference,
    assert_rows,
    make_df,
    collect_sorted,
    read_table_rows,
    write_tables,
)


class PageParser(HTMLParser):
    """Parses list items into text fragments and tables into (classes, rows of (tag, fragments))."""

    def __init__(self, markup):
        super().__init__()
        self.items, self.tables, self.pieces = [], [], []
        self.feed(markup or "")

    def handle_starttag(self, tag, attributes):
        if tag == "table":
            self.tables.append((dict(attributes).get("class", "").split(), []))
        elif tag == "tr":
            self.tables[-1][1].append([])
        elif tag in ("td", "th"):
            self.pieces = []
            self.tables[-1][1][-1].append((tag, self.pieces))
        elif tag == "li":
            self.pieces = []
            self.items.append(self.pieces)

    def handle_endtag(self, tag):
        if tag in ("td", "th", "li"):
            self.pieces = []

    def handle_data(self, text):
        if text.strip():
            self.pieces.append(text.strip())


def parse_topic_pages(data_dir, topic):
    pages = sorted(read_table_rows(data_dir, "code_pages"))
    return [PageParser(markup) for _, url, markup in pages if topic in url]


def read_saved_rows(output_dir):
    (path,) = output_dir.glob("*.csv")
    with open(path, encoding="utf-8", newline="") as file:
        return [tuple(row) for row in csv.reader(file)]


def test_language_codes_match_html_parser_and_are_written_sorted(
    spark, data_dir, tmp_path
):
    expected = {}
    for page in parse_topic_pages(data_dir, "language-codes"):
        rows = next(
            (rows for classes, rows in page.tables if "wikitable" in classes), []
        )
        for cells in (cells for cells in rows[1:] if len(cells) > 1):
            texts = " ".join(cells[0][1]), "".join(cells[1][1])
            name, code = (re.sub(r"\[\d+\]", "", text).strip() for text in texts)
            if name and re.fullmatch("[a-z]{2}", code):
                expected.setdefault(code, name)

    codes_df = code_lists.extract_language_codes(spark, data_dir, str(tmp_path))

    assert_rows(codes_df, expected.items())
    assert read_saved_rows(tmp_path / "language_codes.csv") == [
        tuple(codes_df.columns),
        *collect_sorted(codes_df),
    ]


def test_region_codes_match_html_parser_and_are_written_sorted(
    spark, data_dir, tmp_path
):
    expected = {}
    for page in parse_topic_pages(data_dir, "country-codes"):
        items = (" ".join(item).split() for item in page.items if item)
        entries = [(0, code, " ".join(name)) for code, *name in items]
        for cells in (cells for _, rows in page.tables for cells in rows):
            texts = ["".join(fragments) for tag, fragments in cells if tag == "td"]
            entries += [(1, *texts[:2])] if len(texts) > 1 else []
        for is_historical, code, name in entries:
            if len(name) > 2 and re.fullmatch(
                "[a-z]{4}" if is_historical else "[a-z]{2}", code
            ):
                expected.setdefault((is_historical, code), (code, name, is_historical))

    codes_df = code_lists.extract_region_codes(spark, data_dir, str(tmp_path))

    assert_rows(codes_df, expected.values())
    expected_sorted = [tuple(map(str, expected[key])) for key in sorted(expected)]
    assert read_saved_rows(tmp_path / "region_codes.csv")[1:] == expected_sorted


def test_malformed_html_is_parsed_but_incomplete_lists_are_not_written(spark, tmp_path):
    # Synthetic malformed HTML.
    markup = """
        <!-- <table class="wikitable"><tr><tr><td>Hidden<td>hi</table> -->
        <table class="no-wikitable"><tr><tr><td>Other<td>ot</table>
        <TABLE id=x CLASS='plain wikitable'><TR><TD>Header<TD>he
        <tr><td><a title="a > b">Caf&eacute;</a> &lt;d&apos;or&gt; &amp;lt;<td><b>c</b> a[1]
        <tr><td>Long<td>lng<tr><td>Upper<td>UP<tr><td>[2]<td>no<tr><td>Again<td>ca</TABLE>
        <link><ul><li>aa&#xA0; One<li>bb No<li><i>cc</i>Two\n words</ul>trailing
    """
    pages = [(2, "language-codes country-codes", markup), (1, "language-codes", None)]
    input_dir = write_tables(tmp_path, code_pages=pages)
    output_dir = tmp_path / "lists"

    languages_df = code_lists.extract_language_codes(spark, input_dir, str(output_dir))
    regions_df = code_lists.extract_region_codes(spark, input_dir, str(output_dir))

    assert collect_sorted(languages_df) == [("ca", "Café <d'or> &lt;")]
    assert collect_sorted(regions_df) == [("aa", "One", 0), ("cc", "Two words", 0)]
    assert not output_dir.exists()


def test_code_list_check_reports_all_errors_and_warnings(spark):
    rows = [("aa", "Greater ALPHA", 0), ("bb", "Beta", 0), ("cccc", None, 1)]
    codes_df = make_df(spark, rows, "code string, name string, is_historical int")
    expected = {"aa": "alpha", "bb": "Gamma", "dd": "Delta"}
    assert code_lists.check_code_list(
        codes_df, code_lists.REGION_RULES, expected
    ) == code_lists.CodeListCheckResult(
        faults=[
            "3 codes, not 200 to 300",
            "1 historical codes, not 5",
            "1 entries with a null",
        ],
        surprises=["bb is Beta, not Gamma", "dd is absent"],
    )


def test_codes_differing_only_in_case_resolve_to_first_match(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        **EDGE_CASE_ROWS,
        ref_region_codes=[
            ("na", "a", "0"),
            ("NA", "b", "0"),
            (" ", "c", "0"),
            ("zzzz", "d", "1"),
        ],
        ref_language_codes=[("nA", "a"), ("unknown", "b"), ("", "c")],
    )
    for name in (
        "gold_bridge_akas",
        "regional_releases",
        "language_coverage",
        "check_code_match",
    ):
        DuckDBReference(input_dir).check(name, JOBS[name](spark, input_dir))
