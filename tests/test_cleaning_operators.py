"""Tests for projections, filters, the cleaning funnel, imputation and categorical columns."""

import math

import pytest
from pyspark.sql import functions as F

from tabwright.errors import SchemaError
from tabwright.operators import categories, columns, filters, imputation, recoding
from tabwright.operators.funnel import (
    Deduplicate,
    Filter,
    ObservedFunnel,
    apply_steps,
    cleaning_funnel,
)
from tests.support import assert_same_rows, frame, rows

VALUES = [1.0, 2.0, 2.0, 3.0, 3.0, 4.0, 5.0, 100.0]


def column(df):
    return [value for (value,) in df.collect()]


def test_rename_and_project(spark):
    df = frame(spark, "a INT, b STRING, c DOUBLE", (1, "x", 2.0))
    assert columns.rename_columns(df, {"a": "b", "b": "a", "z": "y"}).columns == [
        "b",
        "a",
        "c",
    ]
    assert columns.project_columns(df, ["c", "a"]).columns == ["c", "a"]
    assert columns.project_columns(df, drop=["a"]).columns == ["b", "c"]
    assert columns.select_numeric(df).columns == ["a", "c"]
    with pytest.raises(SchemaError, match="typo"):
        columns.project_columns(df, drop=["typo"])


def test_conform_schema_warns_and_skips_missing_columns(spark, caplog):
    df = frame(spark, "b INT, a INT, c INT", (1, 2, 3))
    mapping = {"A": "x", "Z": "z", "B": "y"}
    assert columns.conform_schema(df, mapping).first().asDict() == {"x": 2, "y": 1}
    assert "['Z']" in caplog.text
    with pytest.raises(SchemaError):
        columns.conform_schema(df, mapping, strict=True)


def test_coerce_numeric(spark):
    df = frame(
        spark, "t STRING, d DOUBLE, n BIGINT", ("830.0", 2e7, 5), ("1.5", 1.5, 2**40)
    )
    assert rows(columns.coerce_numeric(df, df.columns)) == [
        (830, 20_000_000, 5),
        (None,) * 3,
    ]
    assert rows(columns.coerce_numeric(df, ["t"], whole=False).select("t")) == [
        (830.0,),
        (1.5,),
    ]


def test_numeric_and_lexicographic_filters_differ(spark):
    df = frame(spark, "v INT", 1, 10, 4, 5, 7, 45, -1, None)
    assert column(filters.filter_below(df, "v", 5)) == [1, 4, -1]
    assert column(filters.filter_below_as_text(df, "v", "5")) == [1, 10, 4, 45, -1]


def test_string_filters(spark):
    df = frame(spark, "v STRING", "a", "", " ", None)
    assert column(filters.filter_non_blank(df, "v")) == ["a", " "]
    assert column(filters.filter_equals(df, {"v": "a"})) == ["a"]
    assert column(filters.drop_nulls(df)) == ["a", "", " "]
    assert column(filters.filter_by_selections(df, {"v": None})) == ["a", "", " ", None]
    assert column(filters.filter_by_selections(df, {"v": {"a", ""}})) == ["a", ""]
    assert column(filters.filter_by_selections(df, {"v": []})) == []


def test_funnel_counts_each_step_on_previous_step_output(spark):
    df = frame(
        spark, "a INT, b INT", (None, 1), (0, 1), (2, 2), *[(1, None), (1, 2)] * 2
    )
    steps = [
        Filter("a", F.col("a") > 0),
        Deduplicate("once"),
        Filter("b", F.col("b").isNotNull()),
    ]
    expected = [(0, "loaded", 0, 7), (1, "a", 2, 5), (2, "once", 2, 3), (3, "b", 1, 2)]
    assert rows(cleaning_funnel(df, steps)) == expected
    assert_same_rows(apply_steps(df, steps), [(1, 2), (2, 2)])
    observed = ObservedFunnel(df, steps)
    assert_same_rows(observed.frame, [(1, 2), (2, 2)])
    assert [tuple(step.values()) for step in observed.report()] == expected
    assert rows(cleaning_funnel(df, steps[::2]))[-1] == (2, "b", 2, 3)
    assert [row[2:] for row in rows(cleaning_funnel(df.limit(0), steps))] == [
        (0, 0)
    ] * 4


@pytest.mark.parametrize(
    ("impute", "fill"),
    [
        (imputation.impute_mean, 15.0),
        (imputation.impute_median, 3.0),
        (imputation.impute_mode, 2.0),
    ],
)
def test_imputation_fills_null_nan_and_infinity(spark, impute, fill):
    values = [*VALUES, None, math.nan, math.inf]
    df = frame(
        spark, "v DOUBLE, empty DOUBLE", *((value, math.nan) for value in values)
    )
    assert rows(impute(df, ["v", "empty"])) == [
        (value, None) for value in VALUES + [fill] * 3
    ]


def test_string_mode_breaks_ties_by_smallest_value(spark):
    df = frame(spark, "v STRING", "b", "a", "B", "b", "a", None, None, None)
    assert imputation.compute_fill_values(df, {"v": "mode"}) == {"v": "a"}


def test_normalize_timezones_ignores_case_but_does_not_trim(spark):
    zones = [
        "america/NEW_YORK",
        "Pacific/Honolulu",
        "America/Phoenix",
        " America/Boise",
        None,
    ]
    assert column(
        recoding.normalize_timezones(frame(spark, "v STRING", *zones), "v")
    ) == [
        "Eastern Daylight Time",
        "Hawaii-Aleutian Standard Time",
        "Mountain Standard Time",
        " America/Boise",
        None,
    ]


def test_levels_sort_strings_by_code_point_and_numbers_by_value(spark, either_plan):
    df = frame(
        spark, "t STRING, n INT", ("a", 10), ("B", 9), ("", -1), (None, 9), ("a", None)
    )
    categorical_df = categories.as_category(df, ["t", "n"])
    assert categorical_df.schema["t"].metadata == {"levels": ["", "B", "a"]}
    assert categorical_df.schema["n"].metadata == {"levels": ["-1", "9", "10"]}
    assert rows(categorical_df) == rows(df)


def test_value_shares_breaks_ties_by_level(spark, either_plan):
    shares = categories.value_shares(
        frame(spark, "v STRING", "c", "c", "b", "a", None), ["v"]
    )
    expected = [("v", "c", 2, 50.0, 1), ("v", "a", 1, 25.0, 2), ("v", "b", 1, 25.0, 3)]
    assert_same_rows(shares, expected)
