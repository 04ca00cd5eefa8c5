import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from reelstar.llm.corpus import read_table
from reelstar.llm.ordinal_regression import SparseFeatures, fit_ordinal
from reelstar.llm.quality_classifier import fit_grader, grade_documents
from reelstar.llm.quality_rules import SMOOTHING, evaluate_quality
from reelstar.llm.queries import (
    CLEAN_PROSE,
    JUNK,
    TOXIC_PROSE,
    graded_labels,
    quality_grades,
    quality_verdicts,
    trusted_documents,
)
from tests.llm.support import (
    make_repetitive_text,
    collect_by_id,
    make_corpus,
    make_unique_text,
    split_words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    window_counts = Counter(windows)
    repeated = {
        pos + k
        for pos, window in enumerate(windows)
        if window_counts[window] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def ngrams(text):
    words = split_words(text)
    return [*words, *zip(words, words[1:])]


@pytest.fixture(scope="module")
def labelled(spark):
    """Return the documents, training labels and held-out grades."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels_df = read_table(spark, data_dir, "labels")
    is_held_out = pmod(F.hash("doc_id"), lit(4)) == 0
    grades = collect_by_id(graded_labels(labels_df.filter(is_held_out)), "grade")
    return (
        read_table(spark, data_dir, "documents"),
        labels_df.filter(~is_held_out),
        grades,
    )


def retention_by_grade(kept_by_id, grades):
    totals = Counter(grades.values())
    retained_counts = Counter(
        grade for doc_id, grade in grades.items() if kept_by_id[doc_id]
    )
    return {grade: retained_counts[grade] / totals[grade] for grade in totals}


def test_counts_match_reference_and_drive_filtering_without_trusted_corpus(
    documents, no_documents
):
    at_threshold = f"a b c d e {make_unique_text(1, 40)} a b c d e"
    above_threshold = f"a b c d e {make_unique_text(1, 39)} a b c d e"
    texts = make_corpus(
        at_threshold,
        above_threshold,
        make_unique_text(2, 9),
        make_unique_text(2, 10),
        make_repetitive_text(1, 40),
    )
    actual = collect_by_id(
        evaluate_quality(documents(texts), no_documents),
        *COUNT_COLUMNS,
        "kept",
        "log_ratio",
    )
    expected = {doc_id: reference_counts(text) for doc_id, text in texts.items()}
    assert actual == {
        doc_id: (*row, not row[-1], 0.0) for doc_id, row in expected.items()
    }
    assert [actual[doc_id][-2] for doc_id in list(texts)[:4]] == [
        True,
        False,
        False,
        True,
    ]
    assert evaluate_quality(no_documents, documents(texts)).count() == 0


def test_log_ratio_matches_multinomial_log_likelihood_ratio(documents):
    texts = {
        seed: make_repetitive_text(seed, 60, "abcdefg" if seed % 3 else "abxyz")
        for seed in range(30)
    }
    trusted_texts = {
        seed: make_repetitive_text(seed, 200, "abcdefg") for seed in range(40, 45)
    }
    raw_counts, trusted_counts = (
        Counter(g for t in s.values() for g in ngrams(t))
        for s in (texts, trusted_texts)
    )
    scale = trusted_counts.total() / raw_counts.total()
    log_ratios = {
        g: math.log(
            (trusted_counts[g] + SMOOTHING) / (raw_counts[g] * scale + SMOOTHING)
        )
        for g in raw_counts
    }
    actual = collect_by_id(
        evaluate_quality(documents(texts), documents(trusted_texts)),
        "log_ratio",
        "kept",
    )
    for doc_id, text in texts.items():
        mean = np.mean([log_ratios[ngram] for ngram in ngrams(text)])
        assert actual[doc_id] == (pytest.approx(mean), doc_id % 3 != 0)


def test_rules_drop_held_out_junk_and_keep_prose(labelled):
    docs_df, labels_df, grades = labelled
    verdicts = collect_by_id(
        evaluate_quality(docs_df, trusted_documents(docs_df, labels_df)),
        "kept",
        "base_failed",
    )
    base_passed_grades = {
        doc_id: grade for doc_id, grade in grades.items() if not verdicts[doc_id][1]
    }
    retention = retention_by_grade(
        {doc_id: row[0] for doc_id, row in verdicts.items()}, base_passed_grades
    )
    assert retention[JUNK] < 0.05 and retention[CLEAN_PROSE] > 0.99


def test_classifier_separates_held_out_grades(labelled):
    docs_df, labels_df, grades = labelled
    model = fit_grader(docs_df, graded_labels(labels_df), 3)
    retention = retention_by_grade(
        collect_by_id(grade_documents(docs_df, model, CLEAN_PROSE), "kept"), grades
    )
    assert (
        retention[JUNK] < 0.02
        and retention[TOXIC_PROSE] < 0.2
        and retention[CLEAN_PROSE] > 0.99
    )


def test_ordinal_regression_recovers_true_parameters():
    rng, n_samples = np.random.default_rng(0), 20_000
    weights = np.array([2.0, -1.5, 3.0])
    thresholds = np.array([-1.0, 1.0, 3.5])
    feature_mask = rng.random((n_samples, 3)) < 0.4
    grades = np.searchsorted(
        thresholds, feature_mask @ weights + rng.logistic(size=n_samples)
    )
    features = SparseFeatures(
        n_samples, *np.nonzero(feature_mask), np.ones(feature_mask.sum())
    )
    model = fit_ordinal(features, grades, n_grades=4, n_columns=5, penalty=0.01)
    assert model.weights == pytest.approx([*weights, 0, 0], abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)


def test_classifier_handles_invalid_labels_and_edge_case_documents(
    spark, documents, no_documents
):
    styles = ["### $$$ ###", "plain rude words", "plain kind words"]
    texts = make_corpus(
        *(f"{styles[seed % 3]} {make_unique_text(seed, 5)}" for seed in range(90))
    )
    ids = list(texts)
    rows = [(doc_id, i % 3) for i, doc_id in enumerate(ids[:60])]
    rows += [(ids[0], 2), (ids[1], None), (ids[2], 9), (None, 1), (123456, 0)]
    labels_df = spark.createDataFrame(rows, "doc_id bigint, grade int")
    docs_df = documents(texts)

    model = fit_grader(docs_df, labels_df, 3)
    predictions = collect_by_id(
        grade_documents(docs_df, model, 2), "expected_grade", "kept"
    )
    assert [round(predictions[doc_id][0]) for doc_id in ids[:90]] == [0, 1, 2] * 30
    assert [predictions[doc_id][1] for doc_id in ids[:90]] == [False, False, True] * 30
    assert all(
        predictions[doc_id] == (0, False)
        for doc_id in ids
        if not split_words(texts[doc_id])
    )
    assert predictions.keys() == texts.keys()
    assert grade_documents(no_documents, model, 2).count() == 0

    untrained_predictions_df = grade_documents(
        docs_df, fit_grader(no_documents, labels_df, 3), 2
    )
    assert collect_by_id(untrained_predictions_df, "tail_probability")[
        ids[0]
    ] == pytest.approx(1 / 3, abs=0.01)


@pytest.mark.parametrize("job", [quality_grades, quality_verdicts])
def test_jobs_evaluate_every_document(spark, corpus_dir, job):
    kept_by_id = collect_by_id(job(spark, corpus_dir), "kept")
    assert len(kept_by_id) == read_table(spark, corpus_dir, "documents").count()
    assert 0.6 < sum(kept_by_id.values()) / len(kept_by_id) < 0.97
