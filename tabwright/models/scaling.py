"""Standardisation of numeric columns, using statistics computed over their finite values."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.numbers import finite_or_null


def zscore(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace columns with (x - mean) / sample stddev. A constant column becomes null."""
    return _standardize(df, cols, F.stddev_samp, if_constant=None)


def standard_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace columns with (x - mean) / population stddev. A constant column becomes 0."""
    return _standardize(df, cols, F.stddev_pop, if_constant=0.0)


def _standardize(
    df: DataFrame,
    cols: Sequence[str],
    stddev_fn: Callable[[Column], Column],
    if_constant: float | None,
) -> DataFrame:
    values = {name: finite_or_null(name) for name in cols}
    stats_df = df.agg(
        *(F.array(F.avg(value), stddev_fn(value)) for value in values.values())
    )
    scaled = {}
    for (name, value), (mean, stddev) in zip(values.items(), stats_df.first()):
        fallback = F.when(value.isNotNull(), F.lit(if_constant).cast("double"))
        scaled[name] = (value - mean) / stddev if stddev else fallback
    return df.withColumns(scaled)
