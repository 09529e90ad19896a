"""Cleveland's robust locally weighted regression (LOWESS, 1979), evaluated on a uniform grid.

Each pass scans all (x, y) pairs, and only per-grid-point aggregates are collected between passes.
"""

from collections.abc import Iterable, Iterator, Mapping
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import as_column
from tabwright.functions.numbers import equal_width_bin, is_finite, double_array_literal
from tabwright.operators.filters import filter_finite_rows
from tabwright.operators.quantiles import count_min_max, quantiles, values_at_ranks
from tabwright.plans.sizing import create_local_df
from tabwright.plans.skew import ensure_min_partitions
from tabwright.plans.workspace import cached

# Number of bins in the histogram used to locate neighbourhood boundaries.
_CELLS = 4096

# Weighted sums of 1, g, g^2, y and g * y, where g is the offset of x from the grid point.
_WEIGHTED_SUM_COLUMNS = ("w", "wg", "wgg", "wy", "wgy")


def residual_lowess(
    df: DataFrame,
    fitted: str,
    resid: str,
    frac: float = 2 / 3,
    iters: int = 3,
    grid: int = 50,
    by: str | None = None,
) -> DataFrame:
    """Compute the LOWESS `trend` of `resid` at `grid` points spanning the range of `fitted`.

    At each point, a line is fitted to the nearest `frac` of all pairs using tricube weights. `iters`
    robustness iterations then downweight pairs far from the previous trend. `by` names a
    low-cardinality string column identifying the curves of one chart, which all share each pass.
    """
    curve_name = F.lit("") if by is None else as_column(by)
    x, y = (as_column(col_name).cast("double") for col_name in (fitted, resid))
    labelled_df = (
        filter_finite_rows(df, [fitted, resid])
        .select(curve_name, x, y)
        .toDF("name", "x", "y")
    )
    with cached(ensure_min_partitions(labelled_df)) as labelled_df:
        curve_stats = labelled_df.groupBy("name").agg(*count_min_max("x")).collect()
        curve_conditions = [
            F.col("name").eqNullSafe(row["name"]) for row in curve_stats
        ]
        curve_index = (
            F.array_position(F.array(*curve_conditions, F.lit(True)), True) - 1
        ).cast("int")
        pairs_df = labelled_df.select(curve_index.alias("curve"), "x", "y")
        points = np.array(
            [np.linspace(low, high, grid) for *_, low, high in curve_stats]
        )
        exact_frac, trend = Fraction(frac).limit_denominator(), np.zeros(points.shape)
        neighbour_counts = {
            curve: int(exact_frac * n)
            for curve, (_, n, low, high) in enumerate(curve_stats)
            if exact_frac * n >= 1 and low < high
        }
        robustness = dict.fromkeys(neighbour_counts, F.lit(1.0))
        radii = (
            _neighbourhood_radii(pairs_df, points, neighbour_counts)
            if neighbour_counts
            else None
        )
        for iteration in range(iters + 1):
            if iteration and robustness:
                robustness = _robustness_weights(pairs_df, points, trend, robustness)
            if robustness:
                trend = _fit_local_regressions(
                    pairs_df, _lookup_by_curve(robustness), points, radii, trend
                )
    rows = [
        (row["name"], point, points[curve, point], trend[curve, point])
        for curve, row in enumerate(curve_stats)
        for point in range(grid)
    ]
    schema = "name STRING, point INT, fitted DOUBLE, trend DOUBLE"
    trend_df = create_local_df(df.sparkSession, rows, schema)
    return (
        trend_df.drop("name") if by is None else trend_df.withColumnRenamed("name", by)
    )


def _lookup_by_curve(exprs: Mapping[int, Column]) -> Column:
    """Select the expression for each row's curve, or null if the curve is not in `exprs`."""
    return F.coalesce(
        *(F.when(F.col("curve") == curve, exprs[curve]) for curve in exprs)
    )


def _neighbourhood_radii(
    pairs_df: DataFrame, points: np.ndarray, neighbour_counts: Mapping[int, int]
) -> np.ndarray:
    """Return the exact distance from each grid point to its k-th nearest neighbour.

    `neighbour_counts` gives k for each curve. A histogram identifies the few bins that straddle a
    point's neighbourhood boundary, and distances are computed only for pairs in those bins. The
    broadcast table of boundary bins is bounded by the number of bins times the number of points.
    """
    x_ranges = {curve: map(F.lit, points[curve, [0, -1]]) for curve in neighbour_counts}
    bin_expr = _lookup_by_curve(
        {
            curve: equal_width_bin(F.col("x"), *x_ranges[curve], _CELLS)
            for curve in x_ranges
        }
    )
    binned_df = pairs_df.withColumn("cell", bin_expr).filter(
        F.col("curve").isin(list(neighbour_counts))
    )
    histograms = np.array(
        binned_df.groupBy("curve", "cell").agg(*count_min_max("x")).collect()
    )

    boundary_bins, rank_queries = [], []
    for curve, k in neighbour_counts.items():
        _, bin_ids, counts, bin_mins, bin_maxes = histograms[
            histograms[:, 0] == curve
        ].T
        for point, grid_x in enumerate(points[curve], start=curve * points.shape[1]):
            min_distances = np.maximum(
                np.maximum(bin_mins - grid_x, grid_x - bin_maxes), 0
            )
            max_distances = np.maximum(bin_maxes - grid_x, grid_x - bin_mins)
            is_inside = max_distances < _distance_for_count(min_distances, counts, k)
            is_boundary = ~is_inside & (
                min_distances <= _distance_for_count(max_distances, counts, k)
            )
            boundary_bins += [
                (curve, int(bin_id), point, grid_x) for bin_id in bin_ids[is_boundary]
            ]
            rank = k - 1 - int(counts[is_inside].sum())
            bounds = min_distances[is_boundary].min(), max_distances[is_boundary].max()
            rank_queries.append((point, rank, int(counts[is_boundary].sum()), *bounds))

    spark = pairs_df.sparkSession
    boundary_df = create_local_df(
        spark, boundary_bins, "curve INT, cell INT, point INT, at DOUBLE"
    )
    distances_df = binned_df.join(F.broadcast(boundary_df), ["curve", "cell"]).select(
        "point", F.abs(F.col("x") - F.col("at")).alias("value")
    )
    groups_df = create_local_df(
        spark,
        rank_queries,
        "point INT, rank BIGINT, n BIGINT, min_value DOUBLE, max_value DOUBLE",
    )
    rank_values_df = values_at_ranks(
        distances_df, ["point"], groups_df, F.array("rank")
    )
    radii = np.zeros(points.shape)
    for point, radius in rank_values_df.select(
        "point", F.col("at_rank")[F.col("rank")]
    ).collect():
        radii.flat[point] = radius
    return radii


def _distance_for_count(
    distances: np.ndarray, counts: np.ndarray, target_count: int
) -> float:
    """Return the smallest distance at which the cumulative bin count reaches `target_count`."""
    order = distances.argsort()
    return distances[order[counts[order].cumsum().searchsorted(target_count)]]


def _sum_neighbourhoods(
    points: np.ndarray, radii: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's weighted sums and range of nonzero-weight offsets per grid point."""
    sums = np.zeros((points.size, len(_WEIGHTED_SUM_COLUMNS)))
    low = np.full(points.size, np.inf)
    high = np.full(points.size, -np.inf)
    for batch, curve in (
        (batch, curve) for batch in batches for curve in range(len(points))
    ):
        curve_batch = batch.filter(batch["curve"].to_numpy() == curve).sort_by("x")
        _, x, y, robustness = (column.to_numpy() for column in curve_batch.columns)
        first_point = curve * points.shape[1]
        for point, (grid_x, radius) in enumerate(
            zip(points[curve], radii[curve]), first_point
        ):
            dx = x - grid_x
            neighbourhood = slice(
                dx.searchsorted(-radius, "right"), dx.searchsorted(radius)
            )
            dx, local_y = dx[neighbourhood], y[neighbourhood]
            if dx.size:
                scaled_distance = np.abs(dx) / radius
                tricube_base = 1 - scaled_distance * scaled_distance * scaled_distance
                weight = (
                    robustness[neighbourhood]
                    * tricube_base
                    * tricube_base
                    * tricube_base
                )
                weighted_dx = weight * dx
                sums[point, :3] += weight.sum(), weighted_dx.sum(), weighted_dx @ dx
                sums[point, 3:] += weight @ local_y, weighted_dx @ local_y
                low[point], high[point] = min(low[point], dx[0]), max(
                    high[point], dx[-1]
                )
    yield pa.record_batch(
        {
            "point": np.arange(points.size),
            "low": low,
            "high": high,
            **dict(zip(_WEIGHTED_SUM_COLUMNS, sums.T)),
        }
    )


def _fit_local_regressions(
    pairs_df: DataFrame,
    robustness: Column,
    points: np.ndarray,
    radii: np.ndarray,
    previous_trend: np.ndarray,
) -> np.ndarray:
    """Fit and evaluate a weighted linear regression at each grid point.

    Points with a degenerate fit keep their previous value. Each pair contributes to most points,
    so tasks aggregate in NumPy instead of exploding the pair into one row per point.
    """
    weighted_df = pairs_df.withColumn("robustness", robustness).filter(
        F.col("robustness") > 0
    )
    schema = "point BIGINT, " + ", ".join(
        f"{name} DOUBLE" for name in ("low", "high", *_WEIGHTED_SUM_COLUMNS)
    )
    totals_df = (
        weighted_df.mapInArrow(partial(_sum_neighbourhoods, points, radii), schema)
        .groupBy("point")
        .agg(F.min("low") < F.max("high"), *map(F.sum, _WEIGHTED_SUM_COLUMNS))
    )
    trend = previous_trend.copy()
    for point, has_spread, w, wg, wgg, wy, wgy in totals_df.collect():
        if has_spread and w * wgg > wg * wg:
            trend.flat[point] = (wgg * wy - wg * wgy) / (w * wgg - wg * wg)
    return trend


def _distance_to_trend(points: np.ndarray, trend: np.ndarray) -> Column:
    num_segments = len(points) - 1
    position = (F.col("x") - points[0]) * (num_segments / (points[-1] - points[0]))
    left = F.least(F.floor(position), F.lit(num_segments - 1))
    interpolated = double_array_literal(trend)[left] + double_array_literal(
        np.diff(trend)
    )[left] * (position - left)
    return F.abs(F.col("y") - interpolated)


def _robustness_weights(
    pairs_df: DataFrame, points: np.ndarray, trend: np.ndarray, curves: Iterable[int]
) -> dict[int, Column]:
    """Return bisquare weights per curve, omitting curves whose median absolute error is 0."""
    errors = {
        curve: _distance_to_trend(points[curve], trend[curve]) for curve in curves
    }
    errors_df = pairs_df.select(
        "curve", _lookup_by_curve(errors).alias("value")
    ).filter(is_finite("value"))
    medians = (
        quantiles(errors_df, ["curve"], {"median": 0.5})
        .select("curve", "median")
        .collect()
    )
    scaled_errors = {
        curve: errors[curve] / (6 * median) for curve, median in medians if median > 0
    }
    return {
        curve: F.greatest(1 - error**2, F.lit(0.0)) ** 2
        for curve, error in scaled_errors.items()
    }
