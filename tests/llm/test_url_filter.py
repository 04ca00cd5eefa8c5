"""Tests for URL filtering. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col

from reelstar.llm.bloom import BloomFilter
from reelstar.llm.queries import SITE_RULES, url_verdicts
from reelstar.llm.url_filter import RULE_SCHEMA, evaluate_urls
from tests.llm.support import uses_python_udf

LISTED_URLS = [
    "http://bad.org/page?a=1&b=2",
    "https://bad.org/page/?b=2&a=1",
    "http://bad.org/fr/x",
    "no scheme",
    None,
    *(f"http://filler.org/{i}" for i in range(2000)),
]
VERDICT_CASES = {
    "https://a.net/": ("a.net", "/", "net/", "block"),
    "https://a.net": ("a.net", "", None, "allow"),
    "x://NET/?q": ("net", "/", "net/", "block"),
    "http://planet/": ("planet", "/", None, "allow"),
    "http://a.net:80/": ("a.net:80", "/", None, "allow"),
    "http://M.Example.NET/en/1#x": (
        "m.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://myexample.net/en/1": ("myexample.net", "/en/1", "net/", "block"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "http://É.example.com/de/\n": (
        "É.example.com",
        "/de/\n",
        "example.com/de/",
        "block",
    ),
    "http://a.com?u=http://b.net/": ("a.com", "", None, "allow"),
    "http://bad.org/fr/x": ("bad.org", "/fr/x", "org/fr/", "allow"),
    "HTTPS://me@WWW.bad.org.:443/page/?b=2&utm_id=9&a=1#top": (
        "me@www.bad.org.:443",
        "/page/",
        None,
        "block",
    ),
    "http://bad.org/page?a=1": ("bad.org", "/page", None, "allow"),
    "http://" + "a." * 5000 + "net/": ("a." * 5000 + "net", "/", "net/", "block"),
    "no scheme": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}
PAGE_SCHEMA = (
    "page_id bigint, url string, verdict string, hits string, `a.b` string, key string"
)


@pytest.fixture(scope="module")
def rules(spark):
    edge_case_rules = [
        (None, "/", "block"),
        ("org", "/", None),
        ("NET", "/", "allow"),
        ("net", "/", "block"),
    ]
    return spark.createDataFrame(
        [tuple(rule.values()) for rule in SITE_RULES] + edge_case_rules, RULE_SCHEMA
    )


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(
        [(None, url, "old", "h", "a", "k") for url in VERDICT_CASES] * 2, PAGE_SCHEMA
    )


@pytest.mark.parametrize("filter_bytes", [64, 2**20])
def test_verdicts_are_exact_even_with_saturated_bloom_filter(
    spark, pages, rules, filter_bytes
):
    blocklist_df = spark.createDataFrame([(url,) for url in LISTED_URLS], "url string")
    verdicts_df = evaluate_urls(pages, rules, blocklist_df, filter_bytes)
    rows = verdicts_df.collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == VERDICT_CASES
    assert [(row.hits, row["a.b"], row.key) for row in rows] == [
        ("h", "a", "k")
    ] * 2 * len(VERDICT_CASES)
    assert not uses_python_udf(verdicts_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter(spark.range(20_000), 20_000)
    matched_df = bloom.probe(spark.range(120_000), col("id"), "passes").filter("passes")
    assert matched_df.filter("id < 20000").count() == 20_000
    assert matched_df.filter("id >= 20000").count() < 300


def test_empty_tables(pages, rules):
    assert evaluate_urls(pages.limit(0), rules).count() == 0
    verdicts_df = evaluate_urls(pages, rules.limit(0), pages.limit(0))
    assert {(row.rule, row.verdict) for row in verdicts_df.collect()} == {
        (None, "allow")
    }


def test_job_matches_sql_definition(spark, corpus_dir, defined_rows):
    rows = sorted(map(tuple, url_verdicts(spark, corpus_dir).collect()))
    assert rows == defined_rows("url_verdicts")
