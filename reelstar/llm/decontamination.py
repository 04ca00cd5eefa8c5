"""Detect evaluation benchmark contamination in training text, using only Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    transform,
)

from reelstar.llm.phrase_index import PhraseIndex, term_of, split_words
from reelstar.operators.joins import lookup
from reelstar.session import stage

WINDOW_WORDS = 10


def benchmark_ngrams(benchmark: DataFrame, ngram_size: int = WINDOW_WORDS) -> DataFrame:
    """Return one row per `item_id` and distinct word n-gram (`words`) in its `text`.

    An item shorter than `ngram_size` yields a single n-gram, and an item without words yields none.
    """
    items = benchmark.select(
        "item_id", transform(split_words(col("text")), term_of).alias("all")
    )
    starts = sequence(lit(1), greatest(size("all") - ngram_size + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("all", start, ngram_size))
    item_ngrams = items.filter(size("all") > 0).select(
        "item_id", explode(ngrams).alias("words")
    )
    return item_ngrams.distinct()


def detect_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Return `n_words`, `n_hit`, sorted matching `item_ids` and `contaminated` per indexed document.

    `n_hit` counts the words covered by a match of any benchmark n-gram. `slack` allows up to that
    many words to be inserted into an n-gram, and extends each matched span by the same amount.

    Rows with the same `item_id` form one item with their combined n-grams. An item with a null id
    counts toward `n_hit` but is omitted from `item_ids`. A document without words is never
    contaminated.

    The index covers full texts and treats null text as empty. It drops rows with a null id,
    deduplicates by id and ignores other columns. An empty corpus yields no rows, and an empty
    benchmark yields no hits.
    """
    ngrams = benchmark_ngrams(benchmark, ngram_size)
    # Stage immediately so that the nondeterministic ids cannot change on recomputation.
    phrase_id = monotonically_increasing_id().alias("phrase_id")
    phrases = stage(ngrams.select("words").distinct().select(phrase_id, "words"))
    matches = stage(index.matches(phrases, slack))

    span_lengths = phrases.select("phrase_id", (size("words") + slack).alias("reach"))
    spans = lookup(matches, span_lengths, "phrase_id").groupBy("doc_id", "start")
    spans = spans.agg(F.max(col("start") + col("reach")).alias("end"))
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    hits = spans.withColumn("fresh", newly_covered).groupBy("doc_id")
    hits = hits.agg(F.sum("fresh").alias("covered"), F.max("end").alias("end"))

    phrase_items = lookup(ngrams, phrases, "words").select("phrase_id", "item_id")
    items = lookup(
        matches.select("doc_id", "phrase_id").distinct(), phrase_items, "phrase_id"
    )
    items = items.groupBy("doc_id").agg(
        array_sort(collect_set("item_id")).alias("item_ids")
    )

    n_out_of_bounds = greatest(col("end") - col("n_words"), lit(0))
    n_hit = coalesce(col("covered") - n_out_of_bounds, lit(0))
    report = index.lengths().join(hits, "doc_id", "left").join(items, "doc_id", "left")
    return report.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        (n_hit > 0).alias("contaminated"),
    )
