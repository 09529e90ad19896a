"""Exact quantiles by histogram-based selection.

Spark's `percentile` and `median` collect all distinct values of a group in one task. Here each pass
splits a range into equal-width bins and keeps only the bins that contain a target rank. Once a
range is down to a few rows, each distinct value becomes its own bin. Every pass is a scan with a
partial aggregation; two or three passes are enough to narrow down a trillion rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.columns import as_columns
from tabwright.plans.sizing import Measured, checkpoint_and_measure
from tabwright.plans.skew import broadcast_or_skew_join
from tabwright.settings import QUANTILE_SORT_ROWS

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

CELLS_PER_RANGE = 4096

# Upper bound on the rank error of an approximate quantile, as a fraction of the group size.
RANK_ERROR = 0.001


def count_min_max(value_col: str = "value") -> list[Column]:
    """Return the `n`, `min_value` and `max_value` aggregates that initialize a selection."""
    return [
        F.count(value_col).alias("n"),
        F.min(value_col).alias("min_value"),
        F.max(value_col).alias("max_value"),
    ]


def values_at_ranks(
    values_df: DataFrame,
    keys: Sequence[str],
    groups_df: DataFrame,
    ranks: Column,
    relative_error: float = 0.0,
) -> DataFrame:
    """Add `at_rank` to each group, a map from 0-based rank to the value at that rank.

    `values_df` has non-null `keys` and a finite `value`. `groups_df` has one row per key, with the
    value count `n` and the bounds `min_value` and `max_value`. `ranks` is an expression over
    `groups_df` that evaluates to a short array. With a `relative_error`, refinement stops once a
    range holds at most that fraction of its group, and the range's minimum is used as the estimate.
    """
    if not keys:
        raise ValueError("selection needs a key column; `finite_values` provides one")
    max_sort_rows = QUANTILE_SORT_ROWS.get(values_df.sparkSession)
    is_converged = (F.col("_low") == F.col("_high")) | (
        F.col("_inside") <= F.col("_slack")
    )
    is_narrow = is_converged | (F.col("_inside") <= max_sort_rows)
    initial_range_cols = {
        "_low": F.col("min_value"),
        "_high": F.col("max_value"),
        "_inside": F.col("n"),
        "_slack": F.floor(F.col("n") * relative_error),
        "_before": F.lit(0).cast("bigint"),
        "_ranks": F.array_distinct(ranks.cast("array<bigint>")),
    }
    progress_metrics = {
        "wide": F.count_if(~is_narrow),
        "open": F.count_if(~is_converged),
    }
    ranges = initial_ranges = checkpoint_and_measure(
        groups_df.withColumns(initial_range_cols), **progress_metrics
    )
    values_df = values_df.select(*as_columns(keys), "value")
    while ranges.figures["wide"]:
        ranges = checkpoint_and_measure(
            _refine_ranges(values_df, keys, ranges, is_narrow), **progress_metrics
        )
    converged_df = (
        _refine_ranges(values_df, keys, ranges, is_narrow)
        if ranges.figures["open"]
        else ranges.frame
    )
    rank_values_df = (
        converged_df.select(
            *as_columns(keys), F.explode("_ranks").alias("_rank"), "_low"
        )
        .groupBy(*as_columns(keys))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("_rank", "_low"))).alias(
                "at_rank"
            )
        )
    )
    return broadcast_or_skew_join(rank_values_df, initial_ranges, keys).drop(
        *initial_range_cols
    )


def _refine_ranges(
    values_df: DataFrame, keys: Sequence[str], ranges: Measured, is_narrow: Column
) -> DataFrame:
    """Split each range into bins and keep the bins that contain a target rank.

    The number of bins per range is bounded, so all bins of a group fit in one task.
    """
    value = F.col("value")
    low = F.col("_low")
    high = F.col("_high")
    bin_key = (
        F.when(is_narrow, value)
        .when(value == high, CELLS_PER_RANGE)
        .otherwise(F.floor((value - low) / (high - low) * CELLS_PER_RANGE))
    )
    bins_df = (
        broadcast_or_skew_join(values_df, ranges, keys)
        .filter(value.between(low, high))
        .groupBy(
            *as_columns(keys), "_slack", "_before", "_ranks", bin_key.alias("_position")
        )
        .agg(
            F.min(value).alias("_low"),
            F.max(value).alias("_high"),
            F.count("*").alias("_inside"),
        )
    )
    rank_offset = F.col("_before")
    bin_count = F.col("_inside")
    cumulative_window = Window.partitionBy(*as_columns(keys), "_before").orderBy(
        "_position"
    )
    ranks_in_bin = F.filter(
        "_ranks", lambda rank: rank.between(rank_offset, rank_offset + bin_count - 1)
    )
    return (
        bins_df.repartition(*as_columns(keys))
        .withColumn(
            "_before",
            rank_offset + F.sum(bin_count).over(cumulative_window) - bin_count,
        )
        .withColumn("_ranks", ranks_in_bin)
        .filter(F.size("_ranks") > 0)
        .drop("_position")
    )


def quantiles(
    values_df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    *extra_aggs: Column,
    approximate: bool = False,
) -> DataFrame:
    """Compute `count_min_max`, any `extra_aggs` and the named quantiles per group of finite values.

    An exact quantile is interpolated linearly at position p * (n - 1) of the sorted values.
    `approximate` saves passes by accepting a value within `RANK_ERROR` of that position.
    """
    groups_df = values_df.groupBy(*as_columns(keys)).agg(*count_min_max(), *extra_aggs)
    positions = {name: (F.col("n") - 1) * p for name, p in probabilities.items()}
    ranks = F.array(
        *(round_fn(pos) for pos in positions.values() for round_fn in (F.floor, F.ceil))
    )
    rank_values_df = values_at_ranks(
        values_df, keys, groups_df, ranks, RANK_ERROR if approximate else 0.0
    )

    def interpolate(position: Column) -> Column:
        lower = F.col("at_rank")[F.floor(position)]
        upper = F.col("at_rank")[F.ceil(position)]
        return lower + (upper - lower) * (position - F.floor(position))

    return rank_values_df.withColumns(
        {name: interpolate(pos) for name, pos in positions.items()}
    ).drop("at_rank")
