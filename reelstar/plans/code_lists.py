"""Extract region and language codes from fetched web pages and write the valid lists as CSV."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, when

from reelstar.operators.frames import measure
from reelstar.session import materialize, new_scratch_path
from reelstar.sources import code_pages
from reelstar.sources.delimited import write_csv
from reelstar.sources.tables import CODE_LISTS, Source, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CodeListRules:
    """Validation rules and output sort order for a code list."""

    source: Source
    fewest: int
    most: int
    order: tuple[str, ...]
    historical: int | None = None


LANGUAGE_RULES = CodeListRules(
    CODE_LISTS["ref_language_codes"], 150, 220, order=("language_code",)
)
REGION_RULES = CodeListRules(
    CODE_LISTS["ref_region_codes"],
    200,
    300,
    order=("is_historical", "region_code"),
    historical=5,
)


@dataclass(frozen=True)
class CodeListCheckResult:
    """Validation result: `faults` are errors that block the write; `surprises` are warnings."""

    faults: list[str]
    surprises: list[str]


def check_code_list(
    codes_df: DataFrame, rules: CodeListRules, expected: Mapping[str, str]
) -> CodeListCheckResult:
    """Validate counts and nulls, and that each `expected` code's description contains its name."""
    code_column, description_column = codes_df.columns[:2]
    metric_exprs = {"nulls": count_if(reduce(or_, map(isnull, codes_df.columns)))}
    if rules.historical is not None:
        metric_exprs["historical"] = count_if(col("is_historical") == 1)
    for code in expected:
        metric_exprs[f"name_{code}"] = F.max(
            when(col(code_column) == code, col(description_column))
        )
    metrics = measure(codes_df, **metric_exprs)

    errors, warnings = [], []
    if not rules.fewest <= metrics["row_count"] <= rules.most:
        errors.append(
            f"{metrics['row_count']} codes, not {rules.fewest} to {rules.most}"
        )
    if metrics.get("historical") != rules.historical:
        errors.append(
            f"{metrics['historical']} historical codes, not {rules.historical}"
        )
    if metrics["nulls"]:
        errors.append(f"{metrics['nulls']} entries with a null")
    for code, expected_name in expected.items():
        actual_name = metrics[f"name_{code}"]
        if actual_name is None:
            warnings.append(f"{code} is absent")
        elif expected_name.lower() not in actual_name.lower():
            warnings.append(f"{code} is {actual_name}, not {expected_name}")
    return CodeListCheckResult(errors, warnings)


def save_code_list(
    codes_df: DataFrame,
    rules: CodeListRules,
    output_dir: str,
    expected: Mapping[str, str],
) -> CodeListCheckResult:
    """Write a code list as one sorted CSV file for Bronze ingestion, unless validation fails."""
    file_name = rules.source.file_name("csv")
    result = check_code_list(codes_df, rules, expected)
    for warning in result.surprises:
        log.warning("%s: %s", file_name, warning)
    if result.faults:
        log.warning("%s is not saved: %s", file_name, "; ".join(result.faults))
    else:
        write_csv(
            codes_df.coalesce(1).sortWithinPartitions(*rules.order),
            f"{output_dir}/{file_name}",
        )
    return result


def _publish(
    codes_df: DataFrame,
    rules: CodeListRules,
    output_dir: str | None,
    expected: Mapping[str, str] | None,
) -> DataFrame:
    codes_df = materialize(codes_df)
    output_dir = output_dir or new_scratch_path(codes_df.sparkSession, "code-lists")
    save_code_list(codes_df, rules, output_dir, expected or {})
    return codes_df


def extract_language_codes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract, validate and save the language codes. Return them even if validation fails."""
    pages_df = read_table(spark, data_dir, "code_pages")
    return _publish(
        code_pages.parse_language_codes(pages_df), LANGUAGE_RULES, output_dir, expected
    )


def extract_region_codes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract, validate and save the region codes. Return them even if validation fails."""
    pages_df = read_table(spark, data_dir, "code_pages")
    return _publish(
        code_pages.parse_region_codes(pages_df), REGION_RULES, output_dir, expected
    )
