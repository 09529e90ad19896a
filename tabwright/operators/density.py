"""Gaussian kernel density estimation (KDE), evaluated on a grid."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import as_columns
from tabwright.functions.numbers import grid_point
from tabwright.operators.quantiles import QUARTILES, count_min_max, quantiles
from tabwright.operators.reshape import (
    COLUMN_INDEX,
    melt_finite_values,
    with_column_names,
)
from tabwright.plans.sizing import checkpoint_and_measure
from tabwright.plans.skew import broadcast_or_skew_join

# Densities below this are reported as 0.
DENSITY_FLOOR = 1e-12

# At this resolution, the binning error stays well under 1% of the exact curve's peak.
BINS_PER_BANDWIDTH = 40


def kernel_density(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    grid: int = 200,
    *,
    approximate: bool = False,
) -> DataFrame:
    """Estimate `density` at `grid` points `x` from min to max, per `column_name` and group.

    The `bandwidth` follows Scott's rule. A curve requires at least two distinct finite values.
    `approximate` pre-aggregates the values into narrow bins, so each row is counted once instead
    of requiring a kernel evaluation at every nearby grid point.
    """
    keys = [*by, COLUMN_INDEX]
    values = melt_finite_values(df, cols, by)
    summary = values.groupBy(*as_columns(keys)).agg(
        *count_min_max(), F.stddev_samp("value").alias("std")
    )
    curves = _density_curves(
        values, keys, summary, grid, overhang=0, binned=approximate
    )
    return with_column_names(curves, cols)


def violin_density(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), grid: int = 100
) -> DataFrame:
    """Return density curves extended two bandwidths past min and max, with per-group quartiles."""
    keys = [*by, COLUMN_INDEX]
    values = melt_finite_values(df, cols, by)
    summary = quantiles(values, keys, QUARTILES, F.stddev_samp("value").alias("std"))
    return with_column_names(
        _density_curves(values, keys, summary, grid, overhang=2, binned=False), cols
    )


def _kernel_cutoff(bandwidth: Column) -> Column:
    """Return the distance at which kernels can be truncated without losing float precision.

    Together, the truncated kernels contribute at most the height of one kernel at that distance.
    That is at most half an ULP of `DENSITY_FLOOR`, the smallest non-zero density reported.
    """
    tolerance = math.ulp(DENSITY_FLOOR) / 2 * math.sqrt(2 * math.pi)
    return bandwidth * F.sqrt(
        -2 * F.least(F.log(bandwidth) + math.log(tolerance), F.lit(0.0))
    )


def _density_curves(
    values: DataFrame,
    keys: list[str],
    summary: DataFrame,
    grid: int,
    overhang: int,
    binned: bool,
) -> DataFrame:
    bandwidth = F.col("bandwidth")
    start = F.col("_start")
    end = F.col("_end")
    curve_params = checkpoint_and_measure(
        summary.filter(F.col("max_value") > F.col("min_value"))
        .withColumn("bandwidth", F.col("std") * F.pow("n", -0.2))
        .withColumn("_reach", _kernel_cutoff(bandwidth))
        .withColumn("_start", F.col("min_value") - overhang * bandwidth)
        .withColumn("_end", F.col("max_value") + overhang * bandwidth)
    )
    value = F.col("value")
    kernel_centres = broadcast_or_skew_join(
        values.withColumn("_weight", F.lit(1)), curve_params, keys
    )
    if binned:
        bin_index = F.floor((value - start) / bandwidth * BINS_PER_BANDWIDTH).alias(
            "_bin"
        )
        binned_values = kernel_centres.groupBy(*as_columns(keys), bin_index).agg(
            F.avg(value).alias("value"), F.count("*").alias("_weight")
        )
        kernel_centres = broadcast_or_skew_join(binned_values, curve_params, keys)

    step = (end - start) / (grid - 1)
    first_point = F.greatest(F.ceil((value - F.col("_reach") - start) / step), F.lit(0))
    last_point = F.least(
        F.floor((value + F.col("_reach") - start) / step), F.lit(grid - 1)
    )
    x = grid_point(F.col("point"), start, end, grid - 1)
    z = (x - value) / bandwidth
    kernel_sums = (
        kernel_centres.filter(first_point <= last_point)
        .withColumn(
            "point",
            F.explode(F.sequence(first_point.cast("int"), last_point.cast("int"))),
        )
        .groupBy(*as_columns(keys), "point")
        .agg(F.sum(F.col("_weight") * F.exp(-0.5 * z * z)).alias("_mass"))
    )
    density = F.col("_mass") / (F.col("n") * bandwidth * math.sqrt(2 * math.pi))
    return (
        curve_params.frame.withColumn(
            "point", F.explode(F.sequence(F.lit(0), F.lit(grid - 1)))
        )
        .join(kernel_sums, [*keys, "point"], "left")
        .withColumns(
            {
                "x": x,
                "density": F.when(density >= DENSITY_FLOOR, density).otherwise(0.0),
            }
        )
        .drop("std", "_start", "_end", "_reach", "_mass")
    )
