import json
from datetime import datetime
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.functions import col, initcap, lit

from reelstar.functions import cleansing, html, lists, measures, times
from tests.support import make_df


def check(spark, column_fn, cases, kind="string"):
    input_df = make_df(spark, [(value,) for value in cases], f"cell {kind}")
    assert dict(input_df.select("cell", column_fn(col("cell"))).collect()) == cases


def test_integer_parsing_accepts_only_32_bit_ascii_integers(spark):
    invalid_inputs = [
        None,
        "",
        "\\N",
        "none",
        "abc",
        "1.5",
        "1e3",
        "\t1",
        "1\n",
        "١٢",
        "2147483648",
    ]
    valid_cases = {" 12 ": 12, "+7": 7, "-2147483648": -(2**31), "0" * 30 + "5": 5}
    check(
        spark,
        cleansing.integer_or_sentinel,
        dict.fromkeys(invalid_inputs, -9999) | valid_cases,
    )


def test_number_parsing_requires_digits_on_both_sides_of_decimal_point(spark):
    invalid_cases = dict.fromkeys(["7,5", ".5", "5.", "NaN", "1d", "1e1", None])
    check(spark, cleansing.number_or_null, invalid_cases | {" -7.50 ": -7.5, "3": 3.0})


def test_null_markers_map_to_unknown_case_insensitively(spark):
    null_cases = dict.fromkeys([None, "", "   ", "nOnE", " \\N ", "\\n"], "Unknown")
    valid_cases = {
        "NA": "Na",
        " o'NEIL  mcDonald-smith ": "O'neil  Mcdonald-smith",
        "\xa0ÉA": "\xa0éa",
    }
    check(
        spark,
        partial(cleansing.text_or_unknown, case=initcap),
        null_cases | valid_cases,
    )


def test_brackets_are_stripped_once_from_each_end(spark):
    cases = {
        '["A","B"]': 'A","B',
        "[]": "[]",
        '["]': "]",
        '[""]': "",
        '["🎬': "🎬",
        'a"]\n': 'a"]\n',
    }
    check(spark, cleansing.strip_json_brackets, cases)


def test_only_json_arrays_of_strings_are_parsed(spark):
    # Synthetic inputs that are not valid JSON arrays of strings.
    invalid_inputs = [
        '["a"',
        '["a"] x',
        '["a",1]',
        '["a",null]',
        "['a']",
        '[["a"]]',
        '["\\N"]',
        "a",
        None,
    ]
    large_array = ["x"] * 20_000
    valid_cases = {
        ' ["a,b", "\\u00e9\\""] ': ["a,b", 'é"'],
        "[ ]": [],
        json.dumps(large_array): large_array,
    }
    check(spark, lists.json_strings, dict.fromkeys(invalid_inputs) | valid_cases)


def test_percentage_rounds_half_up_despite_floating_point_error(spark):
    cases = {201: 1.01, 1: 0.01, 29: 0.15, 0: 0.0}
    check(
        spark, lambda count: measures.percentage(count, lit(20_000), 2), cases, "bigint"
    )
    check(
        spark, lambda total: measures.percentage(lit(0), total, 2), {0: None}, "bigint"
    )


def test_correlation_uses_complete_pairs_and_is_null_when_undefined(spark):
    rows = [
        ("line", 1.0, 2.0),
        ("line", 3.0, 6.0),
        ("line", 99.0, None),
        ("single", 1.0, 1.0),
    ]
    rows += [("flat", 0.1, float(b)) for b in range(7)]
    grouped = make_df(spark, rows, "name string, a double, b double").groupBy("name")
    actual = dict(
        grouped.agg(F.round(measures.correlation(col("a"), col("b")), 9)).collect()
    )
    assert actual == {"line": 1.0, "single": None, "flat": None}


def test_correlation_of_constant_column_is_null_across_partitions(spark):
    df = spark.range(49 * 7, numPartitions=7).withColumn(
        "one", (col("id") >= 0).cast("double")
    )
    assert df.agg(measures.correlation(col("one"), col("id"))).first()[0] is None


def test_timestamp_formatting_does_not_shift_times_in_dst_gap(spark):
    dst_gap = datetime(2024, 3, 10, 2, 30)
    cases = {
        dst_gap: f"{dst_gap}.000000",
        dst_gap.replace(microsecond=120): f"{dst_gap}.000120",
    }
    check(spark, times.microseconds_text, cases, "timestamp_ntz")


def test_html_entity_decoding_matches_browser_behavior(spark):
    cases = {
        "M&amacr;ori <b>&Ccaron;esko</b> &lpar;": "Māori Česko (",
        "&#150;&#x1F3AC;&amp;lt; &copy 2024 R&D": "–🎬&lt; © 2024 R&D",
        None: None,
    }
    check(spark, partial(html.text_of, separator=" "), cases)
