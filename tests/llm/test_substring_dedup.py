import pytest

from reelstar.llm.queries import deduplicated_passages
from reelstar.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import (
    make_repetitive_text,
    collect_by_id,
    make_corpus,
    make_unique_text,
    split_words,
)


def reference_removed_positions(texts, window_size):
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        windows = [
            tuple(words[pos : pos + window_size])
            for pos in range(len(words) - window_size + 1)
        ]
        starts = [pos for pos, passage in enumerate(windows) if passage in seen]
        removed[doc_id] = {pos + k for pos in starts for k in range(window_size)}
        seen.update(windows)
    return removed


def assert_matches_reference(result_df, texts, window_size):
    actual = collect_by_id(result_df, "n_words", "n_removed", "spans", "text")
    for doc_id, removed_positions in reference_removed_positions(
        texts, window_size
    ).items():
        n_words, n_removed, spans, text = actual.pop(doc_id)
        words = split_words(texts[doc_id])
        assert (n_words, n_removed) == (len(words), len(removed_positions))
        assert [pos for start, end in spans for pos in range(start, end)] == sorted(
            removed_positions
        )
        assert all(
            span.end < next_span.start for span, next_span in zip(spans, spans[1:])
        )
        assert split_words(text) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert removed_positions or text == (texts[doc_id] or "")
    assert not actual


def test_removes_only_full_window_duplicates_from_later_documents(documents):
    passage = make_unique_text("passage", 120).split()
    intra_doc_repeat = make_unique_text("own", 60)
    texts = make_corpus(
        f"{make_unique_text(1, 30)} {' '.join(passage)} {intra_doc_repeat} {intra_doc_repeat}",
        "\n\t".join(passage[10:60]),
        f"{make_unique_text(2, 30)} {' '.join(passage[:49])} {make_unique_text(3, 30)}",
        f"{' '.join(passage[:55])} break {' '.join(passage[55:])} {make_unique_text(4, 70)}",
        f"{' '.join(passage[100:])} {make_unique_text(4, 70)}",
        " ".join(passage).upper(),
        "la " * 60,
    )
    assert [len(p) for p in reference_removed_positions(texts, 50).values()][:7] == [
        0,
        50,
        0,
        120,
        90,
        0,
        0,
    ]
    assert_matches_reference(remove_duplicate_substrings(documents(texts)), texts, 50)


@pytest.mark.parametrize("window, tree_suffixes", [(1, 1000), (9, 1000), (14, 20)])
def test_handles_overlapping_duplicates_and_skewed_prefixes(
    documents, window, tree_suffixes
):
    common_passage = make_unique_text("famous", window + 1)
    texts = {seed: make_repetitive_text(seed, 120, "ab") for seed in range(25)}
    texts |= {
        seed: f"{make_unique_text(seed, 9)} {common_passage} {make_unique_text(-seed / 2, 9)}"
        for seed in range(30, 130)
    }
    assert_matches_reference(
        remove_duplicate_substrings(documents(texts), window, tree_suffixes),
        texts,
        window,
    )


def test_empty_input_returns_no_rows(no_documents):
    assert remove_duplicate_substrings(no_documents).count() == 0


def test_job_matches_sql_definition(spark, corpus_dir, defined_rows):
    rows = sorted(map(tuple, deduplicated_passages(spark, corpus_dir).collect()))
    assert rows == defined_rows("deduplicated_passages")
    assert any(row[2] for row in rows)
