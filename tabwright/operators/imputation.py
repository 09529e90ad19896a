"""Impute missing values with a column's mean, median or mode.

Null, NaN and infinite values count as missing. Fill values are computed up front, one per
column, so the fill itself is a projection with literals.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import as_column
from tabwright.operators.columns import (
    non_finite_to_null,
    numeric_columns,
    project_columns,
)
from tabwright.operators.quantiles import quantiles
from tabwright.operators.reshape import (
    COLUMN_INDEX,
    melt_finite_values,
    aggregate_per_column,
)
from tabwright.plans.concurrency import run_concurrently


def _means(df: DataFrame, cols: Sequence[str]) -> dict[str, object]:
    return dict(zip(cols, df.agg(*(F.avg(as_column(name)) for name in cols)).first()))


def _medians(
    df: DataFrame, cols: Sequence[str], approximate: bool
) -> dict[str, object]:
    values = melt_finite_values(df, cols)
    medians = quantiles(
        values, [COLUMN_INDEX], {"median": 0.5}, approximate=approximate
    )
    return {
        cols[i]: median
        for i, median in medians.select(COLUMN_INDEX, "median").collect()
    }


def _modes(df: DataFrame, cols: Sequence[str]) -> dict[str, object]:
    """Compute modes via grouping sets, as Spark's `mode` holds all distinct values in one task."""
    columns = [as_column(name) for name in cols]
    counts = df.groupingSets([[column] for column in columns], *columns).agg(
        (-F.count("*")).alias("_rarity")
    )
    mode_aggs = (
        F.min(F.when(column.isNotNull(), F.struct("_rarity", column.alias("value"))))[
            "value"
        ]
        for column in columns
    )
    return dict(zip(cols, counts.agg(*mode_aggs).first()))


METHODS = {
    "mean": _means,
    "median": partial(_medians, approximate=False),
    "approx_median": partial(_medians, approximate=True),
    "mode": _modes,
}


def compute_fill_values(df: DataFrame, methods: Mapping[str, str]) -> dict[str, object]:
    """Compute each column's fill value using its method from `METHODS`; None if it has no values.

    The mean is unrounded, the median is interpolated, and mode ties resolve to the smallest value.
    """
    cleaned_df = non_finite_to_null(project_columns(df, list(methods)))
    actions = [
        partial(
            METHODS[method],
            cleaned_df,
            [name for name in methods if methods[name] == method],
        )
        for method in set(methods.values())
    ]
    fill_values = dict.fromkeys(methods)
    for result in run_concurrently(df.sparkSession, actions):
        fill_values.update(result)
    return fill_values


def fill_missing(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Replace missing values using `fill_values`, a mapping of column name to fill value."""
    return non_finite_to_null(df, fill_values).withColumns(
        {
            name: F.coalesce(as_column(name), F.lit(value))
            for name, value in fill_values.items()
        }
    )


def impute(df: DataFrame, methods: Mapping[str, str]) -> DataFrame:
    """Impute each column using its method in `methods`."""
    return fill_missing(df, compute_fill_values(df, methods))


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Impute columns with their means."""
    return impute(df, dict.fromkeys(cols, "mean"))


def impute_median(
    df: DataFrame, cols: Sequence[str], *, approximate: bool = False
) -> DataFrame:
    """Impute columns with their medians; `approximate` estimates them in fewer passes."""
    return impute(df, dict.fromkeys(cols, "approx_median" if approximate else "median"))


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Impute numeric or string columns with their most frequent values."""
    return impute(df, dict.fromkeys(cols, "mode"))


def imputation_report(df: DataFrame, methods: Mapping[str, str]) -> DataFrame:
    """Report each column's missing count, fill value, and stddev before and after `impute`."""
    fill_values = compute_fill_values(df, methods)
    numeric_cols = set(numeric_columns(df))

    def build_metrics(name: str) -> dict[str, Column]:
        is_numeric = name in numeric_cols
        value = (as_column(name) if is_numeric else F.lit(None)).cast("double")
        numeric_fill = F.lit(fill_values[name] if is_numeric else None).cast("double")
        return {
            "method": F.lit(methods[name]),
            "n_filled": F.count_if(as_column(name).isNull()),
            "fill_number": numeric_fill,
            "fill_text": F.lit(None if is_numeric else fill_values[name]).cast(
                "string"
            ),
            "std_before": F.stddev_samp(value),
            "std_after": F.stddev_samp(F.coalesce(value, numeric_fill)),
        }

    return aggregate_per_column(
        non_finite_to_null(df, methods), list(methods), build_metrics
    )
