"""Data quality checks modelled on database constraints. They report violations and drop no rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, VarcharType

from tabwright.errors import DataError
from tabwright.functions.columns import as_column, as_columns
from tabwright.functions.text import is_non_empty
from tabwright.functions.times import parse_us_date
from tabwright.operators.columns import nan_to_null
from tabwright.operators.filters import all_of, distinct_rows, drop_nulls
from tabwright.operators.reshape import (
    explode_structs,
    aggregate_per_column,
    make_struct,
)


def check_domain(df: DataFrame, bounds: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Count each column's values within, below and above its inclusive bounds. Nulls pass."""

    def build_metrics(name: str) -> dict[str, Column]:
        value, (low, high) = as_column(name), bounds[name]
        n_below = F.count_if(value < low)
        n_above = F.count_if(value > high)
        return {
            "n_valid": F.count(value) - n_below - n_above,
            "n_below": n_below,
            "n_above": n_above,
            "n_null": F.count("*") - F.count(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
            "passed": n_below + n_above == 0,
        }

    return aggregate_per_column(nan_to_null(df), list(bounds), build_metrics)


def check_unique(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column, allow_null: bool = True
) -> DataFrame:
    """Return the keys that violate uniqueness, with `problem`, `n_rows` and any `extra_aggs`.

    `problem` is 'repeated' for a duplicate key. Keys containing a null are ignored if `allow_null`
    is set, and reported as 'null_key' otherwise.
    """
    is_non_null_key = all_of(as_column(name).isNotNull() for name in keys)
    problem = F.when(is_non_null_key, "repeated").otherwise("null_key")
    return (
        (df.filter(is_non_null_key) if allow_null else df)
        .groupBy(*as_columns(keys))
        .agg(problem.alias("problem"), F.count("*").alias("n_rows"), *extra_aggs)
        .filter((F.col("n_rows") > 1) | ~is_non_null_key)
    )


def check_foreign_key(
    child: DataFrame, parent: DataFrame, on: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null child keys missing from `parent`, with `n_rows` per key and `by` group.

    `on` maps child columns to parent columns. The child is aggregated and the parent deduplicated
    before the anti join, so hot keys do not skew it.
    """
    keys = list(on)
    grouped = drop_nulls(child, keys).groupBy(*as_columns([*by, *keys]))
    child_counts = grouped.agg(F.count("*").alias("n_rows"))
    parent_keys = distinct_rows(parent, list(on.values())).toDF(*keys)
    return child_counts.join(parent_keys, keys, "left_anti")


def _type_limit_violation(text: Column, ddl_type: str) -> Column:
    data_type = DataType.fromDDL(ddl_type)
    if isinstance(data_type, VarcharType):
        return F.when(F.length(text) > data_type.length, "too_long")
    if isinstance(data_type, NumericType):
        return F.when(text.try_cast(data_type).isNull(), "bad_number")
    if isinstance(data_type, DateType):
        return F.when(parse_us_date(text).isNull(), "bad_date")
    raise ValueError(f"no limit check for {ddl_type}")


def check_type_limits(
    df: DataFrame, limits: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per value that violates its column's declared type, with the `keep` columns.

    Supported types are VARCHAR(n) (`problem` 'too_long'), any numeric type ('bad_number'), and
    DATE for month/day/year strings ('bad_date'). Nulls and empty strings always pass.
    """
    string_cols = {name: as_column(name).cast("string") for name in limits}
    checks = [
        make_struct(
            column_name=name,
            problem=_type_limit_violation(text, limits[name]),
            bad_value=text,
        )
        for name, text in string_cols.items()
    ]
    return (
        df.select(*as_columns(keep), explode_structs(checks))
        .filter(F.col("problem").isNotNull() & is_non_empty("bad_value"))
        .withColumn("n_chars", F.length("bad_value"))
    )


def type_limit_violations(limits: Mapping[str, str]) -> Column:
    """Format a row's `check_type_limits` violations, e.g. 'name: too_long'; empty if none."""
    string_cols = {name: as_column(name).cast("string") for name in limits}
    violations = (
        F.when(
            is_non_empty(text),
            F.concat(F.lit(f"{name}: "), _type_limit_violation(text, limits[name])),
        )
        for name, text in string_cols.items()
    )
    return F.concat_ws(", ", *violations)


def check_single_period(
    df: DataFrame, year: str, month: str, by: Sequence[str] = ()
) -> DataFrame:
    """Check that each group covers one month. `year` and `month` are set if `status` is 'ok'."""
    periods = distinct_rows(df, [*by, year, month]).groupBy(*as_columns(by))
    n_months = F.count_distinct(as_column(month))
    n_years = F.count_distinct(as_column(year))
    status = (
        F.when((n_months == 0) | (n_years == 0), "no_period")
        .when(n_months > 1, "multiple_months")
        .when(n_years > 1, "multiple_years")
        .otherwise("ok")
    )
    return periods.agg(
        n_months.cast("int").alias("n_months"),
        n_years.cast("int").alias("n_years"),
        status.alias("status"),
        F.when(status == "ok", F.min(as_column(year))).alias("year"),
        F.when(status == "ok", F.min(as_column(month))).alias("month"),
    )


def get_single_period(
    df: DataFrame, year: str = "year", month: str = "month"
) -> tuple[int, int]:
    """Return the table's year and month. Raise `DataError` unless it has exactly one period."""
    result = check_single_period(df, year, month).first()
    if result["status"] != "ok":
        raise DataError(
            f"expected a single period, found {result['n_months']} month(s)"
            f" and {result['n_years']} year(s)"
        )
    return result["year"], result["month"]
