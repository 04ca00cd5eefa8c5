"""Operators must handle partitions that contain only null, empty or whitespace-only text."""

import pytest

from reelstar.llm.packing import pack_sequences
from reelstar.llm.quality_classifier import fit_grader, grade_documents
from reelstar.llm.quality_rules import evaluate_quality
from reelstar.llm.queries import SEQUENCE_VOCABULARY
from reelstar.llm.substring_dedup import remove_duplicate_substrings
from reelstar.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import collect_by_id

TEXTS = {1: None, 2: "", 3: "\n"}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS.items(), "doc_id int, text string").coalesce(2)


def test_both_quality_filters_reject_blank_documents(docs):
    assert collect_by_id(
        evaluate_quality(docs, docs), "n_words", "kept"
    ) == dict.fromkeys(TEXTS, (0, False))
    model = fit_grader(docs, docs.selectExpr("doc_id", "1 AS grade"), n_grades=2)
    assert collect_by_id(grade_documents(docs, model, 1), "kept") == dict.fromkeys(
        TEXTS, False
    )


def test_substring_dedup_removes_nothing_from_blank_documents(docs):
    assert collect_by_id(
        remove_duplicate_substrings(docs), "n_removed"
    ) == dict.fromkeys(TEXTS, 0)


def test_packs_blank_documents_into_one_sequence(docs):
    (sequence,) = pack_sequences(
        docs, resolve_tokenizer_path(SEQUENCE_VOCABULARY), 0
    ).collect()
    assert [(piece.doc_id, piece.length) for piece in sequence.pieces] == [
        (3, 2),
        (1, 1),
        (2, 1),
    ]
