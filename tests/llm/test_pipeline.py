import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from reelstar.session import stage
from tests.llm.support import collect_by_id, make_unique_text

LONG = make_unique_text("long", 30_000)
QUESTION = make_unique_text("question", 20)
FOOTER = make_unique_text("footer", 15)

# doc_id -> (text, stage expected to drop it, or None if it is retained).
DOCUMENT_CASES = {
    1: (f"{make_unique_text(1, 80)}\n{FOOTER}", None),
    2: (f"{make_unique_text(2, 80)}\n\n{FOOTER}!", None),
    3: (LONG, None),
    4: (None, "quality_rules"),
    5: ("", "quality_rules"),
    6: ("buy now " * 40, "quality_rules"),
    7: (f"{make_unique_text(1, 80)}\n{FOOTER}", "line_dedup"),
    8: (LONG.replace("ba ", "ba\n"), "simhash_near_dedup"),
    9: (f"{make_unique_text(9, 50)} {QUESTION}", "benchmark_decontamination"),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, no_documents):
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": no_documents,
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id bigint, text string"
        ),
        "labels": spark.createDataFrame(
            [(1, None, None)], "doc_id bigint, quality int, toxic int"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_drops_expected_documents_and_preserves_schema(
    spark, documents, folder
):
    docs_df = documents({doc_id: text for doc_id, (text, _) in DOCUMENT_CASES.items()})
    docs_df = docs_df.select(length("text").cast("bigint").alias("n_chars"), "*")
    expected_dtypes = docs_df.dtypes
    expected_ids = set(DOCUMENT_CASES)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for stage_name, stage_fn in filters:
        docs_df = stage(stage_fn(spark, docs_df, folder))
        expected_ids -= {
            doc_id
            for doc_id, (_, dropped_by) in DOCUMENT_CASES.items()
            if dropped_by == stage_name
        }
        assert docs_df.dtypes == expected_dtypes
        assert collect_by_id(docs_df, "kept", "removed") == dict.fromkeys(
            expected_ids, ("kept", "removed")
        )

    texts = {1: DOCUMENT_CASES[1][0], 2: f"{make_unique_text(2, 80)}\n", 3: LONG}
    assert collect_by_id(docs_df, "text", "n_chars") == {
        doc_id: (text, len(text)) for doc_id, text in texts.items()
    }
    totals = (
        pack(spark, docs_df, folder)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
        .collect()
    )
    assert sorted(row[0] for row in totals if row[1] == row[2]) == [1, 2, 3]


def test_pipeline_handles_empty_input(spark, folder):
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_downstream_stages_handle_null_and_duplicate_rows_independently(
    spark, documents, folder
):
    texts = {
        1: make_unique_text(1, 30),
        2: None,
        3: "",
        4: " \n ",
        5: make_unique_text(1, 30),
    }
    docs_df = documents(texts)
    for stage_fn, expected_ids in [
        (corpus_pipeline.drop_repeated_lines, [1, 2, 3, 4]),
        (corpus_pipeline.drop_near_duplicates, [1, 2]),
        (corpus_pipeline.drop_contaminated, [1, 2, 3, 4, 5]),
    ]:
        assert collect_by_id(stage_fn(spark, docs_df, folder), "text") == {
            doc_id: texts[doc_id] for doc_id in expected_ids
        }
    assert collect_by_id(corpus_pipeline.pack(spark, docs_df, folder), "length")[2] == 1
