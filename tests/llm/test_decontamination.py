import re

import pytest

from reelstar.llm import corpus as corpus_module
from reelstar.llm.decontamination import detect_contamination
from reelstar.llm.phrase_index import PhraseIndex
from reelstar.llm.queries import benchmark_contamination
from tests.llm.support import (
    make_repetitive_text,
    collect_by_id,
    make_corpus,
    make_unique_text,
    uses_python_udf,
)

QUESTION = make_unique_text("question", 25)
WORDS = QUESTION.split()
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, " ".join(WORDS[3:15])),
    (3, "two, words"),
    (4, "ÉtÉ"),
    (5, "la " * 12),
    (6, make_repetitive_text(1, 30, "ab")),
    (7, None),
    (8, " ?! "),
    (9, "in no document at all"),
    (None, "one"),
]
TEXTS = make_corpus(
    f"{make_unique_text(1, 20)} {QUESTION} {make_unique_text(2, 5)}",
    "...".join(WORDS[:10]).replace("a", "A"),
    " ".join(WORDS[:9]),
    " ".join([*WORDS[:5], "inserted", *WORDS[5:10]]),
    " ".join(reversed(WORDS)),
    *(make_repetitive_text(seed, 200, "ab") for seed in range(4)),
)


def normalized_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(text, slack):
    words = normalized_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = normalized_words(item_text)
        for offset in range(max(len(item_words) - 9, bool(item_words))):
            window = item_words[offset : offset + 10]
            for start in (pos for pos, word in enumerate(words) if word == window[0]):
                if all(
                    w in words[pos : pos + slack + 1]
                    for pos, w in enumerate(window, start)
                ):
                    hit_positions.update(
                        range(start, min(start + len(window) + slack, len(words)))
                    )
                    item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(item_ids - {None}),
        bool(hit_positions),
    )


@pytest.fixture(scope="module")
def index(documents):
    return PhraseIndex.build(documents(TEXTS))


@pytest.fixture(scope="module")
def items(spark):
    rows = [(*item, "clash") for item in BENCHMARK_ITEMS]
    return spark.createDataFrame(rows, "item_id bigint, text string, words string")


@pytest.mark.parametrize("slack, broadcast_bytes", [(0, 2**20), (1, 0)])
def test_contamination_matches_brute_force_search(
    index, items, monkeypatch, slack, broadcast_bytes
):
    monkeypatch.setattr(corpus_module, "BROADCAST_BYTES", broadcast_bytes)
    report_df = detect_contamination(index, items, slack=slack)
    actual = collect_by_id(report_df, "n_words", "n_hit", "item_ids", "contaminated")
    assert actual == {
        doc_id: reference_contamination(text, slack) for doc_id, text in TEXTS.items()
    }
    assert [actual[doc_id][3] for doc_id in list(TEXTS)[:5]] == [
        True,
        True,
        False,
        slack,
        False,
    ]
    assert not uses_python_udf(report_df)


def test_index_stores_every_word_position(index):
    postings = {tuple(row) for row in index.postings.filter("term != ''").collect()}
    assert postings == {
        (word, doc_id, pos)
        for doc_id in TEXTS
        for pos, word in enumerate(normalized_words(TEXTS[doc_id]))
    }


def test_empty_tables(index, items, no_documents):
    assert set(
        collect_by_id(detect_contamination(index, items.limit(0)), "n_hit").values()
    ) == {0}
    assert detect_contamination(PhraseIndex.build(no_documents), items).count() == 0


def test_job_matches_sql_definition(spark, corpus_dir, defined_rows):
    rows = sorted(map(tuple, benchmark_contamination(spark, corpus_dir).collect()))
    assert rows == defined_rows("benchmark_contamination")
    assert any(row[-1] for row in rows)
