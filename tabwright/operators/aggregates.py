"""Counts, means and rates per group. Means use only finite values and are null if none exist."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.bands import Bands, assign_band
from tabwright.functions.columns import as_column, as_columns
from tabwright.functions.numbers import finite_or_null
from tabwright.operators.filters import drop_nulls
from tabwright.plans.sizing import checkpoint_and_measure


def group_count(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Count the non-null values of `value_col` per group as `n`. Null keys form their own group."""
    return df.groupBy(*as_columns(by)).agg(F.count(as_column(value_col)).alias("n"))


def group_mean(
    df: DataFrame, by: Sequence[str], value_col: str, *, keep_null_keys: bool = False
) -> DataFrame:
    """Return the count `n` and the `mean` of the finite values in each group."""
    input_df = df if keep_null_keys else drop_nulls(df, by)
    return input_df.groupBy(*as_columns(by)).agg(
        F.count(finite_or_null(value_col)).alias("n"),
        F.avg(finite_or_null(value_col)).alias("mean"),
    )


def kpi_mean(df: DataFrame, value_col: str) -> DataFrame:
    """Return a single row with `n` and `mean` over the whole table."""
    return group_mean(df, [], value_col)


def mean_by_band(df: DataFrame, col: str, bands: Bands, value_col: str) -> DataFrame:
    """Return `n` and `mean` of `value_col` per `band` of `col`. Unmatched rows get a null band."""
    banded_df = df.withColumn("band", assign_band(col, bands))
    return group_mean(banded_df, ["band"], value_col, keep_null_keys=True)


def means_by_key(
    df: DataFrame,
    keys: Sequence[str],
    mean_aliases: Mapping[str, str],
    count: str = "n",
) -> DataFrame:
    """Aggregate complete rows per key to a `count` and the mean of each column in `mean_aliases`.

    A model fitted on the result weights every key equally, regardless of its row count.
    """
    mean_exprs = (
        F.avg(as_column(source)).alias(name) for source, name in mean_aliases.items()
    )
    complete_df = drop_nulls(df, [*keys, *mean_aliases])
    return complete_df.groupBy(*as_columns(keys)).agg(
        F.count("*").alias(count), *mean_exprs
    )


def rate_by_group(
    df: DataFrame, by: Sequence[str], flag: str, positive: object
) -> DataFrame:
    """Count non-null (`n_known`) and positive (`n_positive`) flags per group, with their `rate`."""
    n_known = F.count(as_column(flag))
    n_positive = F.count_if(as_column(flag) == positive)
    return df.groupBy(*as_columns(by)).agg(
        n_known.alias("n_known"),
        n_positive.alias("n_positive"),
        F.try_divide(n_positive, n_known).alias("rate"),
    )


def kpi_rate(df: DataFrame, flag: str, positive: object) -> DataFrame:
    """Return a single row with the pooled rate over the whole table."""
    return rate_by_group(df, [], flag, positive)


def rate_with_reference(
    df: DataFrame, by: Sequence[str], flag: str, positive: object
) -> DataFrame:
    """Return `rate_by_group` plus `reference_rate`, the unweighted mean of the group rates."""
    rates = checkpoint_and_measure(rate_by_group(df, by, flag, positive)).frame
    return rates.withColumn("reference_rate", rates.agg(F.avg("rate")).scalar())


def banded_counts(
    df: DataFrame, by: Sequence[str], col: str, bands: Bands
) -> DataFrame:
    """Return one row per group, including null keys, with one count column per band of `col`."""
    counts = (F.count_if(F.col("_band") == label).alias(label) for label in bands)
    return (
        df.withColumn("_band", assign_band(col, bands))
        .groupBy(*as_columns(by))
        .agg(*counts)
    )
