"""A persisted positional inverted index for phrase search, using only Spark SQL."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    asc_nulls_first,
    col,
    count_distinct,
    explode,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    translate,
    when,
)

from reelstar.llm.bloom import BloomFilter
from reelstar.llm.corpus import ROW_BYTES, document_texts, with_join_hint, total
from reelstar.operators.joins import lookup
from reelstar.session import new_scratch_path, stage, stage_and_count

# Words are delimited by non-alphanumeric ASCII characters. They are listed individually because
# Java compiles such a list to a lookup table, which it does not do for ranges.
_WORD_BREAK = (
    "[" + "".join(f"\\x{c:02x}" for c in range(128) if not chr(c).isalnum()) + "]+"
)

# Sentinel appended to every document, so that its position gives the document length.
_END_TERM = ""

POSTINGS_SCHEMA = "term string, doc_id bigint, position int"

# The Parquet v2 writer uses delta encoding when dictionary encoding is disabled.
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


def split_words(text: Column) -> Column:
    """Split text into words without normalizing them. Null text yields null."""
    return array_remove(split(text, _WORD_BREAK), "")


def term_of(word: Column) -> Column:
    """Normalize a word to its index term by lowercasing only ASCII letters."""
    ascii_lower = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(word) == octet_length(word), lower(word)).otherwise(ascii_lower)


class PhraseIndex:
    """An inverted index whose `postings` hold each word's term, document and zero-based position.

    The index is partitioned by document, as in a search engine. Each file holds the posting lists
    of its own documents, so building it requires no shuffle and frequent terms do not cause skew
    across files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.postings = spark.read.schema(POSTINGS_SCHEMA).parquet(path)

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> PhraseIndex:
        """Index `docs` into a new directory, by default under the shared scratch directory."""
        path = path or new_scratch_path(docs.sparkSession, "postings")
        words = posexplode(array_append(split_words(col("text")), _END_TERM))
        word_positions = document_texts(docs).select(
            "doc_id", words.alias("position", "word")
        )
        postings = word_positions.select(
            term_of(col("word")).alias("term"), "doc_id", "position"
        )
        # A single numeric sort key enables radix sort, which also preserves each posting list's order.
        postings.sortWithinPartitions(F.hash("term")).write.options(
            **_DELTA_ENCODING_OPTIONS
        ).parquet(path)
        return cls(docs.sparkSession, path)

    def lengths(self) -> DataFrame:
        """Return the word count (`n_words`) of each `doc_id`."""
        sentinels = self.postings.filter(col("term") == _END_TERM)
        return sentinels.select(
            "doc_id", col("position").cast("bigint").alias("n_words")
        )

    def matches(self, phrases: DataFrame, slack: int = 0) -> DataFrame:
        """Return the `phrase_id`, `doc_id` and `start` of every phrase match.

        `phrases` has a unique `phrase_id` and a `words` array; an empty phrase matches nothing. A
        match has the first word at `start` and every other word at its expected position or up to
        `slack` positions later, so `slack=0` requires an exact match.

        Candidate starts come from the posting list of a phrase's rarest term, and the second rarest
        prunes nearly all of them. Postings of common terms are read only for the remaining documents.
        """
        slots, n_bytes = self._slots_by_rarity(phrases, slack)

        def select_slots(condition: Column) -> DataFrame:
            return slots.filter(condition).select(
                "phrase_id", "term", "slot", "lag", "n_slots"
            )

        def intersect(
            starts: DataFrame, query_slots: DataFrame, postings: DataFrame
        ) -> DataFrame:
            probes = lookup(starts, with_join_hint(query_slots, n_bytes), "phrase_id")
            probes = probes.withColumn("position", col("start") + col("lag"))
            term_postings = _filter_postings(postings, query_slots, n_bytes)
            return probes.join(term_postings, ["doc_id", "position", "term"])

        match_cols = ["phrase_id", "doc_id", "start"]
        start = (col("position") - col("lag")).alias("start")
        candidates = lookup(
            self.postings,
            with_join_hint(select_slots(col("rank") == 1), n_bytes),
            "term",
        )
        candidates = candidates.select("phrase_id", "doc_id", start).filter(
            col("start") >= 0
        )
        second_rarest = select_slots(col("rank") == least(lit(2), "n_slots"))
        pruned_candidates = (
            intersect(candidates, second_rarest, self.postings)
            .select(match_cols)
            .distinct()
        )
        pruned_candidates, count = stage_and_count(pruned_candidates)

        doc_filter = BloomFilter(pruned_candidates.select("doc_id"), count)
        candidate_postings = doc_filter.probe(
            self.postings, col("doc_id"), "near"
        ).filter("near")
        slot_matches = intersect(
            pruned_candidates, select_slots(lit(True)), candidate_postings
        )
        n_matched = count_distinct("slot") if slack else F.count("slot")
        match_counts = slot_matches.groupBy(*match_cols, "n_slots").agg(
            n_matched.alias("filled")
        )
        return match_counts.filter(col("filled") == col("n_slots")).select(match_cols)

    def _slots_by_rarity(self, phrases: DataFrame, slack: int) -> tuple[DataFrame, int]:
        """Return phrase words with their rarity `rank` and each allowed `lag`, and their byte size."""
        word = posexplode("words").alias("slot", "word")
        slots = phrases.select("phrase_id", size("words").alias("n_slots"), word)
        slots = slots.withColumn("term", term_of(col("word"))).drop("word")
        n_bytes = (slack + 1) * total(slots, octet_length("term") + 2 * ROW_BYTES)

        frequencies = (
            _filter_postings(self.postings, slots, n_bytes).groupBy("term").count()
        )
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "slot"
        )
        ranked = lookup(slots, frequencies, "term", "left")
        ranked = ranked.withColumn("rank", row_number().over(rarity_window))
        max_lag = when(col("slot") == 0, 0).otherwise(col("slot") + slack)
        return (
            stage(ranked.withColumn("lag", explode(sequence("slot", max_lag)))),
            n_bytes,
        )


def _filter_postings(postings: DataFrame, slots: DataFrame, n_bytes: int) -> DataFrame:
    return lookup(
        postings,
        with_join_hint(slots.select("term").distinct(), n_bytes),
        "term",
        "left_semi",
    )
