"""Descriptive statistics for summary tables, box plots, histograms and scatter plots.

All functions ignore null, NaN and infinite values, as well as rows with a null group key.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import as_column, as_columns
from tabwright.functions.numbers import equal_width_bin, grid_point
from tabwright.operators.columns import numeric_columns
from tabwright.operators.filters import filter_finite_rows, drop_nulls
from tabwright.operators.quantiles import QUARTILES, count_min_max, quantiles
from tabwright.operators.reshape import (
    COLUMN_INDEX,
    melt_finite_values,
    with_column_names,
)
from tabwright.plans.sizing import Measured, checkpoint_and_measure
from tabwright.plans.skew import broadcast_or_skew_join

# Box-plot fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5


def describe(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    by: Sequence[str] = (),
    *,
    approximate: bool = False,
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and quartiles per `column_name` and group.

    `cols` defaults to all numeric columns. Without groups, an empty column gets a row with n = 0.
    """
    cols = numeric_columns(df) if cols is None else cols
    keys = [*by, COLUMN_INDEX]
    moments = F.avg("value").alias("mean"), F.stddev_samp("value").alias("std")
    values = melt_finite_values(df, cols, by)
    summary = quantiles(values, keys, QUARTILES, *moments, approximate=approximate)
    stat_cols = ("n", "mean", "std", "min_value", *QUARTILES, "max_value")
    return with_column_names(
        summary.select(*as_columns(keys), *stat_cols), cols, with_empty=not by
    )


def _compute_fences(values: DataFrame, keys: Sequence[str]) -> Measured:
    q1, q3 = F.col("q1"), F.col("q3")
    fence_offset = IQR_MULTIPLIER * (q3 - q1)
    fences = {"low_fence": q1 - fence_offset, "high_fence": q3 + fence_offset}
    return checkpoint_and_measure(
        quantiles(values, keys, QUARTILES).withColumns(fences)
    )


def box_stats(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per `column_name` and group.

    Each whisker extends from its quartile to the most extreme value on or inside the fence.
    """
    keys = [*by, COLUMN_INDEX]
    values = melt_finite_values(df, cols, by)
    value = F.col("value")
    is_low = value < F.col("low_fence")
    is_high = value > F.col("high_fence")
    return (
        broadcast_or_skew_join(values, _compute_fences(values, keys), keys)
        .groupBy(*as_columns(keys), "n", *QUARTILES)
        .agg(
            F.least(F.min(F.when(~is_low, value)), "q1").alias("whisker_low"),
            F.greatest(F.max(F.when(~is_high, value)), "q3").alias("whisker_high"),
            F.count_if(is_low).alias("outliers_low"),
            F.count_if(is_high).alias("outliers_high"),
        )
        .transform(with_column_names, cols)
    )


def list_outliers(df: DataFrame, cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Return one row per value strictly outside its column's IQR fences, with `keep` columns."""
    values = melt_finite_values(df, cols, keep=keep)
    value = F.col("value")
    side = F.when(value < F.col("low_fence"), "low").when(
        value > F.col("high_fence"), "high"
    )
    return (
        broadcast_or_skew_join(
            values, _compute_fences(values, [COLUMN_INDEX]), [COLUMN_INDEX]
        )
        .filter(side.isNotNull())
        .transform(with_column_names, cols)
        .select(
            "column_name",
            *as_columns(keep),
            value.alias("outlier"),
            side.alias("side"),
            "low_fence",
            "high_fence",
        )
    )


def histogram(df: DataFrame, col: str, bins: int, density: bool = False) -> DataFrame:
    """Count values in equal-width bins from min to max, returning `bin`, its edges and `n_values`.

    Empty bins are included, and the range of a constant column is padded by 0.5 on each side.
    `density` adds a column of count / (n * bin width), which integrates to 1.
    """
    values = melt_finite_values(df, [col])
    return _count_bins(values, *values.agg(*count_min_max()).first(), bins, density)


def histograms(df: DataFrame, cols: Sequence[str], bins: int) -> DataFrame:
    """Compute a `histogram` for each non-empty `column_name`, using two scans in total."""
    values = melt_finite_values(df, cols)
    low = F.col("low")
    high = F.col("high")
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bound_aggs = (F.min("value") - padding).alias("low"), (
        F.max("value") + padding
    ).alias("high")
    bounds = checkpoint_and_measure(values.groupBy(COLUMN_INDEX).agg(*bound_aggs))
    bin_index = equal_width_bin(F.col("value"), low, high, bins).alias("bin")
    counts = (
        broadcast_or_skew_join(values, bounds, [COLUMN_INDEX])
        .groupBy(COLUMN_INDEX, bin_index)
        .count()
    )
    all_bins = bounds.frame.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    hist_df = all_bins.join(counts, [COLUMN_INDEX, "bin"], "left")
    return with_column_names(
        hist_df.select(COLUMN_INDEX, *_bin_columns(low, high, bins)), cols
    )


def _bin_columns(low: Column, high: Column, bins: int) -> list[Column]:
    return [
        F.col("bin"),
        grid_point(F.col("bin"), low, high, bins).alias("bin_low"),
        grid_point(F.col("bin") + 1, low, high, bins).alias("bin_high"),
        F.coalesce("count", F.lit(0)).alias("n_values"),
    ]


def histogram_auto(df: DataFrame, col: str, density: bool = False) -> DataFrame:
    """Compute a `histogram` using the smaller of the Freedman-Diaconis and Sturges bin widths."""
    values = melt_finite_values(df, [col])
    summary = quantiles(values, [COLUMN_INDEX], {"q1": 0.25, "q3": 0.75}).collect()
    if not summary:
        return _count_bins(values, 0, None, None, 1, density)
    _, n, low, high, q1, q3 = summary[0]
    widths = [2 * (q3 - q1) / math.cbrt(n), (high - low) / (math.log2(n) + 1)]
    bins = max(
        (math.ceil((high - low) / width) for width in widths if width > 0), default=1
    )
    return _count_bins(values, n, low, high, bins, density)


def _count_bins(
    values: DataFrame,
    n: int,
    low: float | None,
    high: float | None,
    bins: int,
    density: bool,
) -> DataFrame:
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5
    bounds = F.lit(low), F.lit(high)
    counts = values.groupBy(
        equal_width_bin(F.col("value"), *bounds, bins).alias("bin")
    ).count()
    all_bins = values.sparkSession.range(bins if n else 0).select(
        F.col("id").cast("int").alias("bin")
    )
    hist_df = all_bins.join(counts, "bin", "left").select(*_bin_columns(*bounds, bins))
    area = n * (high - low) / bins
    return (
        hist_df.withColumn("density", F.try_divide("n_values", F.lit(area)))
        if density
        else hist_df
    )


def scatter_grid(
    df: DataFrame, x: str, y: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a 2D histogram of `x` and `y`: the row count `n` per group, `x_bin` and `y_bin`.

    All groups share the same bin edges, and empty cells are omitted.
    """
    valid_df = filter_finite_rows(drop_nulls(df, by), [x, y])
    axes = {"x_bin": as_column(x).cast("double"), "y_bin": as_column(y).cast("double")}
    axis_bounds = valid_df.agg(
        *(F.array(F.min(axis), F.max(axis)) for axis in axes.values())
    ).first()
    bin_cols = [
        equal_width_bin(
            axis, *(F.lit(bound).cast("double") for bound in bounds), bins
        ).alias(name)
        for (name, axis), bounds in zip(axes.items(), axis_bounds)
    ]
    return valid_df.groupBy(*as_columns(by), *bin_cols).agg(F.count("*").alias("n"))
