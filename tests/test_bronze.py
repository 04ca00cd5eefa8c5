import csv
import gzip
import random

import pytest

from reelstar.plans import bronze
from reelstar.sources.lake import Lake
from reelstar.sources.tables import CODE_LISTS, SOURCES
from tests.support import (
    assert_rows,
    collect_sorted,
    read_table_rows,
    write_source_files,
)

CREW = SOURCES["title_crew"]

# Synthetic text fragments that CSV and TSV parsers often mishandle.
TEXT_FRAGMENTS = [
    '"',
    '""',
    ",",
    " ",
    "\\",
    "\\N",
    "NA",
    "#",
    "é",
    "🎬",
    "'",
    "\xa0",
    "null",
    "x",
]


def make_edge_case_rows():
    rng = random.Random(3)
    cells = (
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(4))) for _ in range(3000)
    )
    return [("", "", ""), (" ", " ", " "), *zip(cells, cells, cells)]


@pytest.mark.parametrize(
    ("file_name", "opener"), [("tsv", open), ("tsv.gz", gzip.open)]
)
def test_tsv_ingestion_preserves_text(spark, tmp_path, file_name, opener):
    rows, lake = make_edge_case_rows(), Lake(spark)
    with opener(tmp_path / CREW.file_name(file_name), "wt", encoding="utf-8") as file:
        file.writelines("\t".join(row) + "\n" for row in [CREW.columns.values(), *rows])

    record = bronze.land(lake, str(tmp_path), CREW.name, "tsv")

    lineage = (lake.run.at, CREW.file_name(file_name), lake.run.user)
    expected = [
        (*(None if c in ("", "\\N") else c for c in row), *lineage) for row in rows
    ]
    assert_rows(lake.read("bronze_title_crew"), expected)
    assert record.findings == {"source_rows": len(rows), "row_count": len(rows)}


def test_malformed_lines_are_quarantined_and_reported_as_mismatch(
    spark, data_dir, tmp_path
):
    source_dir = write_source_files(tmp_path, data_dir)
    lake = Lake(spark)
    header = "\t".join(CREW.columns.values())
    malformed = ["", "tt2\tnm2", "tt3\tnm3\tnm3\tsurplus"]
    lines = [header, "tt1\tnm1\t\\N", header, *malformed]
    (tmp_path / CREW.file_name("tsv")).write_text("\n".join(lines) + "\n")

    report_df = bronze.ingest_snapshot(spark, source_dir, lake.root)

    mismatches = {
        row.table_name: row for row in report_df.filter("status = 'MISMATCH'").collect()
    }
    assert mismatches.keys() == {"bronze_title_crew", "TOTAL"}
    assert mismatches["bronze_title_crew"][1:3] == (5, 2)
    bronze_df = lake.read("bronze_title_crew").select(*CREW.columns)
    assert_rows(bronze_df, [("tt1", "nm1", None), tuple(CREW.columns.values())])
    assert_rows(lake.read(bronze.malformed_lines_table(CREW.name)), zip(malformed))


def test_csv_ingestion_preserves_quoted_text(spark, tmp_path):
    rows, lake = make_edge_case_rows(), Lake(spark)
    with open(
        tmp_path / CREW.file_name("csv"), "w", encoding="utf-8", newline=""
    ) as file:
        csv.writer(file).writerows([CREW.columns.values(), *rows])
    bronze.land(lake, str(tmp_path), CREW.name, "csv")
    bronze_df = lake.read("bronze_title_crew").select(*CREW.columns)
    assert_rows(bronze_df, [tuple(cell or None for cell in row) for row in rows])


def test_snapshot_ingestion_overwrites_existing_table(spark, data_dir, tmp_path):
    source_dir = write_source_files(tmp_path, data_dir)
    lake = Lake(spark)
    lake.overwrite("bronze_title_crew", spark.range(5))

    report = collect_sorted(bronze.ingest_snapshot(spark, source_dir, lake.root))

    rows = [row for name in SOURCES for row in read_table_rows(data_dir, name)]
    cells = [cell for row in rows for cell in row]
    non_null = [cell for cell in cells if cell not in (None, "", "\\N")]
    totals = (
        len(rows),
        len(rows),
        len(cells) - len(non_null),
        sum(map(len, non_null)),
        "MATCH",
    )
    assert len(report) == 8 and ("TOTAL", *totals) in report


def test_code_lists_are_stored_without_audit_columns(spark, data_dir, tmp_path):
    lake = Lake(spark)
    bronze.ingest_code_lists(spark, write_source_files(tmp_path, data_dir), lake.root)
    for name in CODE_LISTS:
        assert_rows(lake.read(name), read_table_rows(data_dir, name))


def test_refresh_is_idempotent_and_quarantines_invalid_lines(
    spark, data_dir, definitions
):
    lake = Lake(spark)
    for _ in range(2):
        bronze.bronze_ingest_refresh(spark, data_dir, lake.root)
    table_dfs = {
        table: lake.load(lake.parts(table).values()) for table in bronze.LINE_TABLES
    }

    lines = definitions.rows("classified_lines", "file_id, line_no, line_text, status")
    ingested = [
        line
        for df in table_dfs.values()
        for line in collect_sorted(df["file_id", "line_no"])
    ]
    assert_rows(ingested, [line[:2] for line in lines])
    assert_rows(
        table_dfs[bronze.QUARANTINE_TABLE].select(
            "file_id", "line_no", "line_text", "status"
        ),
        [line for line in lines if line[3] not in ("accepted", "header")],
    )
    (person,) = (
        table_dfs["bronze_refresh_name_basics"].filter("file_id = 905").collect()
    )
    assert person[:3] == ("nm1", None, None)
