"""URL filtering with allow and block rules, implemented entirely in Spark SQL."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
)

from reelstar.llm.bloom import BloomFilter
from reelstar.llm.corpus import (
    BROADCAST_BYTES,
    ROW_BYTES,
    with_join_hint,
    unique_column_name,
)
from reelstar.operators.frames import measure
from reelstar.operators.joins import lookup, lookup_salted
from reelstar.session import apply_session_defaults, stage, stage_and_count

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

# Captures the host, path and query after the first "://".
_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Host parts that do not affect page identity: userinfo, "www.", a trailing dot and default ports.
_HOST_STRIP_PATTERN = r"(?s)^(.*@)?(www\.)?|\.?(:80|:443)?\z"

# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"^(utm_\w+|gclid|fbclid)(=|\z)"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first `://` up to `/`, `?`, `#` or the end."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path, up to `?`, `#` or the end. Host and path are empty if there is no `://`."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, fragment, redundant host parts, trailing slashes and tracking parameters,
    and sorts the remaining query parameters.
    """
    host = nullif(regexp_replace(extract_host(url), _HOST_STRIP_PATTERN, ""), lit(""))
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = array_join(sort_array(parameters), "&")
    return concat(host, rtrim(extract_path(url), lit("/")), lit("?"), query)


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    filter_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` columns to `pages`, based on each row's `url`.

    A rule matches its `host` and all subdomains when the URL's path starts with its `path`. The
    longest matching rule sets the `verdict`; ties go to a block, then to the lexicographically
    greater rule. If no rule matches, a page is blocked when its canonical URL equals that of a
    `url` in `blocklist`, and allowed otherwise. Null or malformed URLs are allowed, and rules or
    blocklist entries without a host or verdict are ignored. Duplicate pages are preserved. The four
    columns overwrite any existing columns with the same names.

    Rules and blocklist entries share one Bloom filter of at most `filter_bytes`. URL keys that it
    rejects are never shuffled. The rest go through an exact hash join to remove false positives.
    """
    apply_session_defaults(pages.sparkSession)
    entries = stage(_build_rule_entries(rules, blocklist))
    stats = measure(
        entries,
        n_bytes=F.sum(2 * (octet_length("key") + ROW_BYTES)),
        labels=collect_set("labels"),
        path_chars=collect_set("path_chars"),
    )
    bloom = BloomFilter(entries.select("key"), stats["row_count"], filter_bytes)

    url = col("url")
    parsed = pages.drop("host", "path", "rule", "verdict")
    parsed = parsed.withColumns({"host": extract_host(url), "path": extract_path(url)})
    keys = array_append(
        _rule_keys(stats["labels"], stats["path_chars"]), canonical_url(url)
    )
    url_keys = parsed.select("url", explode(keys).alias("key"))
    candidates = (
        bloom.probe(url_keys, col("key"), "hit")
        .filter("hit")
        .select("url", "key")
        .distinct()
    )

    rule_lookup = with_join_hint(
        entries.select("key", "rule", "verdict"), stats["n_bytes"] or 0
    )
    best_match = F.max(
        struct(F.length("rule").alias("length"), "verdict", "rule")
    ).alias("best")
    decisions = lookup(candidates, rule_lookup, "key").groupBy("url").agg(best_match)
    evaluated = _join_decisions(
        parsed, decisions.select("url", "best.rule", "best.verdict")
    )
    return evaluated.withColumn("verdict", coalesce("verdict", lit(ALLOW)))


def _join_decisions(pages: DataFrame, decisions: DataFrame) -> DataFrame:
    """Left join on `url`, using a Bloom filter so nearly all unmatched pages skip the shuffle."""
    decisions, count = stage_and_count(decisions)
    hit_col = unique_column_name(pages, "decided")
    probed = BloomFilter(decisions.select("url"), count).probe(
        pages, col("url"), hit_col
    )
    packed = (
        probed.filter(hit_col).drop(hit_col).select("url", struct("*").alias("page"))
    )
    joined = lookup_salted(packed, {"url": decisions}, "left", even=False)
    joined = joined.select("page.*", "rule", "verdict")
    return joined.unionByName(
        probed.filter(~col(hit_col)).drop(hit_col), allowMissingColumns=True
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group_index)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_rule_entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Build a keyed lookup table of rules and blocklist URLs. Only blocklist keys contain `?`."""
    host = nullif(_ascii_lower(col("host")), lit(""))
    path = coalesce("path", lit(""))
    entries = rules.select(
        concat(host, path).alias("key"),
        concat(host, path).alias("rule"),
        "verdict",
        size(split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_chars"),
    )
    if blocklist is not None:
        key = canonical_url(col("url")).alias("key")
        verdict = lit(BLOCK).alias("verdict")
        entries = entries.unionByName(
            blocklist.select(key, verdict), allowMissingColumns=True
        )
    return entries.dropna(subset=["key", "verdict"]).distinct()


def _rule_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build join keys from each `host` suffix and `path` prefix, at the lengths the rules use."""
    hosts = array(*(substring_index("host", ".", -count) for count in label_counts))
    paths = array(*(substring("path", 1, length) for length in path_lengths))
    hosts, paths = (
        array_distinct(parts.cast("array<string>")) for parts in (hosts, paths)
    )
    return flatten(transform(hosts, lambda h: transform(paths, lambda p: concat(h, p))))
