"""Column expressions. The malformed inputs here are made up for the tests."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tabwright.functions.bands import assign_band
from tabwright.functions.columns import as_column
from tabwright.functions.csv_text import parse_csv_fields, split_csv_lines
from tabwright.functions.formats import format_measure
from tabwright.functions.numbers import (
    finite_or_null,
    log1p_transform,
    parse_integer,
    parse_real,
)
from tabwright.functions.text import concat_label, normalize_code, recode, parse_yes_no
from tabwright.functions.times import (
    date_from_parts,
    timestamp_from_hhmm,
    hhmm_to_seconds,
    parse_hhmm_strict,
    parse_us_date,
    extract_time_features,
)
from tests.support import configured, evaluate_expression


def assert_expression_results(spark, expression, schema, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, schema, *cases)))
        == cases
    )


def test_as_column_escapes_dots_and_backticks(spark):
    assert evaluate_expression(spark, as_column("a.b`c"), "`a.b``c` INT", 3) == [3]


def test_parse_integer(spark):
    valid = {"0830": 830, " 830 ": 830, "830.0": 830, "-5.00": -5, "+7": 7, "-0": 0}
    edge_cases = {"-2147483648": -(2**31), "2147483648": None, "0" * 30 + "1": 1}
    invalid = ["", " ", "NA", "NaN", "12.5", "8:30", "12 min", "1e3", "-", None]
    invalid += ["\t5", "5\n", "\uff15"]
    assert_expression_results(
        spark,
        parse_integer("v"),
        "v STRING",
        valid | edge_cases | dict.fromkeys(invalid),
    )


def test_parse_real(spark):
    cases = {
        "12.5": 12.5,
        " -.5e1": -5.0,
        "Infinity": math.inf,
        "NaN": None,
        "1d": None,
        "": None,
    }
    assert_expression_results(spark, parse_real("v"), "v STRING", cases)


def test_finite_or_null_and_log1p_return_null_for_non_finite_values(spark):
    values = [math.nan, math.inf, -math.inf, None, -1.0, 0.0]
    assert evaluate_expression(spark, finite_or_null("v"), "v DOUBLE", *values) == [
        None
    ] * 4 + [-1.0, 0.0]
    assert evaluate_expression(spark, log1p_transform("v"), "v DOUBLE", *values) == [
        None
    ] * 5 + [0.0]


def test_normalize_code_trims_unicode_whitespace(spark):
    cases = {
        " jfk\t\n": "JFK",
        "\u00a0sfo\u3000": "SFO",
        "a b": "A B",
        " \t": "",
        None: None,
    }
    assert_expression_results(spark, normalize_code("v"), "v STRING", cases)


def test_normalize_code_is_fast_on_long_internal_whitespace(spark):
    text = "A" + " " * 300_000 + "B"
    assert evaluate_expression(spark, normalize_code("v"), "v STRING", text + " ") == [
        text
    ]


def test_concat_label_returns_null_if_any_part_is_null(spark):
    cases = {("a", "b"): "a b", ("a", None): None, (None, "b"): None, ("", ""): " "}
    assert_expression_results(
        spark, concat_label("x", "y"), "x STRING, y STRING", cases
    )


def test_recode_and_parse_yes_no_match_exactly_by_default(spark):
    assert_expression_results(
        spark,
        recode("v", {"a": "b", "b": "c"}),
        "v STRING",
        {"a": "b", "b": "c", "A": "A"},
    )
    assert_expression_results(
        spark,
        recode("v", {"Ab": "x"}, ignore_case=True),
        "v STRING",
        {"aB": "x", None: None},
    )
    assert_expression_results(
        spark,
        parse_yes_no("v"),
        "v STRING",
        {"Yes": True, "No": False, "yes": None, None: None},
    )


def test_parse_us_date(spark):
    valid = {"1/5/1980": date(1980, 1, 5), "01/05/1980": date(1980, 1, 5)}
    edge_cases = {"2/29/2000": date(2000, 2, 29), "1/1/0001": date(1, 1, 1)}
    invalid = [
        "2/29/1900",
        "31/12/1990",
        "00/00/0000",
        "1/5/80",
        "1/5/1980 ",
        "2019-04-07",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        parse_us_date("v"),
        "v STRING",
        valid | edge_cases | dict.fromkeys(invalid),
    )


def test_date_from_parts_returns_null_for_invalid_dates(spark):
    invalid = [
        (2025, 2, 29),
        (2025, 13, 1),
        (2025, 1, 0),
        (2**31 - 1, 1, 1),
        (None, 1, 1),
    ]
    cases = {(2024, 2, 29): date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert_expression_results(
        spark, date_from_parts("y", "m", "d"), "y INT, m INT, d INT", cases
    )


def test_hhmm_to_seconds(spark):
    cases = {5: 300, 830: 30600, 2359: 86340, 2400: 0, 0: 0}
    invalid = [1260, 2401, 2530, -1, 2**31 - 1, None]
    assert_expression_results(
        spark, hhmm_to_seconds("v"), "v INT", cases | dict.fromkeys(invalid)
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_timestamps_roll_over_at_2400_and_ignore_session_time_zone(spark, zone):
    cases = {
        (date(2025, 1, 31), 2400): datetime(2025, 2, 1),
        (date(2025, 3, 9), 230): datetime(2025, 3, 9, 2, 30),
        (date(2025, 1, 1), 1260): None,
        (None, 830): None,
    }
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        assert_expression_results(
            spark, timestamp_from_hhmm("d", "t"), "d DATE, t INT", cases
        )
        dst_gap_time = datetime(2025, 3, 9, 2, 30)
        features = evaluate_expression(
            spark, extract_time_features("t"), "t TIMESTAMP_NTZ", dst_gap_time
        )
    assert features == [(date(2025, 3, 9), 6, 9000)]


def test_parse_hhmm_strict_reports_first_error(spark):
    valid = {"0100": (3600, None), " 0000\u00a0": (0, None), "2359": (86340, None)}
    out_of_range = {
        "2400": (None, "hour"),
        "2560": (None, "hour"),
        "0860": (None, "minute"),
    }
    malformed = ["830", "08ab", "07:45", "+830", "\uff10830", ""]
    cases = valid | out_of_range | dict.fromkeys(malformed, (None, "format"))
    assert_expression_results(spark, parse_hhmm_strict("v"), "v STRING", cases)


def test_assign_band_upper_bound_is_exclusive(spark):
    band_expr = assign_band("v", {"old": 65, "young": 18})
    values = [17.9, 18.0, 64.9, 65.0, math.inf, math.nan, None]
    expected = [None, "young", "young", "old", "old", None, None]
    assert evaluate_expression(spark, band_expr, "v DOUBLE", *values) == expected


def test_display_formats(spark):
    currency_cases = {
        4269.5: "$4,270",
        -84.5: "-$85",
        -0.2: "$0",
        1234567.0: "$1,234,567",
        None: None,
    }
    assert_expression_results(
        spark, format_measure("v", "currency"), "v DOUBLE", currency_cases
    )
    percent_cases = {
        1 / 16: "6.3%",
        23 / 80: "28.8%",
        1.0: "100.0%",
        0.0: "0.0%",
        None: None,
    }
    assert_expression_results(
        spark, format_measure("v", "percent"), "v DOUBLE", percent_cases
    )
    zip_cases = {742: "00742", -42: "-0042", 1234567: "1234567", None: None}
    assert_expression_results(spark, format_measure("v", "zip"), "v INT", zip_cases)


def test_parses_csv_lines_and_fields(spark):
    assert_expression_results(
        spark,
        split_csv_lines("v"),
        "v STRING",
        {"\ufeffa\r\n\r\nb\n\nc": ["a", "b", "c"], "": []},
    )
    field_cases = {
        "a,,c,": ["a", "", "c", ""],
        '"a,b","say ""hi""",,""': ["a,b", 'say "hi"', "", ""],
        '"open': None,
        '"a"b': None,
        'a"b': None,
    }
    assert_expression_results(spark, parse_csv_fields("v"), "v STRING", field_cases)


def test_long_quoted_field_does_not_cause_stack_overflow(spark):
    line = '"' + 'a""' * 100_000 + '",' + "x," * 50_000
    assert evaluate_expression(
        spark, F.size(parse_csv_fields("v")), "v STRING", line
    ) == [50_002]
