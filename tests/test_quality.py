"""Tests for column profiling and constraint checks."""

import math

import pytest

from tabwright.errors import DataError
from tabwright.operators import constraints, profiling
from tests.support import assert_same_rows, frame, rows


def test_profile_counts_nan_as_missing_and_two_missing_values_as_duplicates(spark):
    df = frame(
        spark,
        "id BIGINT, gaps DOUBLE, text STRING, zero DOUBLE",
        (1, None, "a", 0.0),
        (2, math.nan, "A", -0.0),
        (3, 1.0, None, 1.0),
    )
    assert rows(profiling.profile_columns(df)) == [
        ("id", "integer", 3, 3, 0, False),
        ("gaps", "real", 3, 1, 2, True),
        ("text", "text", 3, 2, 1, False),
        ("zero", "real", 3, 3, 0, True),
    ]
    assert profiling.duplicate_value_columns(df) == ["gaps", "zero"]
    assert rows(profiling.null_counts(df, only_nonzero=True)) == [
        ("gaps", 3, 2),
        ("text", 3, 1),
    ]


def test_approx_distinct_counts_include_empty_strings_and_never_exceed_non_null_count(
    spark,
):
    df = frame(
        spark, "text STRING, absent DOUBLE", ("", None), ("", math.nan), ("a", None)
    )
    assert rows(profiling.approx_distinct_counts(df)) == [
        ("text", 3, 2),
        ("absent", 0, 0),
    ]
    ((_, n_present, estimate),) = rows(
        profiling.approx_distinct_counts(spark.range(500_000))
    )
    assert 0.97 * n_present <= estimate <= n_present


def test_check_domain(spark):
    df = frame(
        spark, "a INT, b INT", (0, None), (1, None), (8, None), (9, None), (None, None)
    )
    assert rows(constraints.check_domain(df, {"a": (1, 8), "b": (1, 8)})) == [
        ("a", 2, 1, 1, 1, 0, 9, False),
        ("b", 0, 0, 0, 5, None, None, True),
    ]


def test_null_violates_primary_key_but_not_unique_constraint(spark):
    df = frame(spark, "k INT", 1, 1, 2, None)
    assert rows(constraints.check_unique(df, ["k"])) == [(1, "repeated", 2)]
    pk_violations_df = constraints.check_unique(df, ["k"], allow_null=False)
    assert_same_rows(pk_violations_df, [(1, "repeated", 2), (None, "null_key", 1)])


def test_foreign_key_check_ignores_null_and_duplicate_parent_keys(spark):
    child_df = frame(spark, "ref INT", 1, 2, 2, None)
    parent_df = frame(spark, "id INT", 1, 1, None)
    assert rows(constraints.check_foreign_key(child_df, parent_df, {"ref": "id"})) == [
        (2, 2)
    ]


def test_type_limits_count_code_points(spark):
    df = frame(
        spark,
        "id INT, name STRING, price STRING, day STRING",
        (1, "\U0001f600\u00e9", "99.9", "2/29/2024"),
        (2, "ab ", "100", "2/30/2024"),
        (3, None, "", ""),
    )
    column_types = {"name": "VARCHAR(2)", "price": "DECIMAL(3,1)", "day": "DATE"}
    assert rows(constraints.check_type_limits(df, column_types, keep=["id"])) == [
        (2, "name", "too_long", "ab ", 3),
        (2, "price", "bad_number", "100", 3),
        (2, "day", "bad_date", "2/30/2024", 9),
    ]


@pytest.mark.parametrize(
    "periods", [[], [(2025, 1), (2025, 2)], [(2024, 1), (2025, 1)]]
)
def test_get_single_period_raises_on_zero_or_multiple_periods(spark, periods):
    with pytest.raises(DataError):
        constraints.get_single_period(frame(spark, "year INT, month INT", *periods))


def test_get_single_period_ignores_nulls(spark):
    df = frame(spark, "year INT, month INT", (2025, None), (None, 1), (2025, 1))
    assert constraints.get_single_period(df) == (2025, 1)
