"""Simple linear regression with a confidence band."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.numbers import grid_point
from tabwright.operators.quantiles import count_min_max
from tabwright.operators.reshape import finite_pairs
from tabwright.operators.tails import student_critical
from tabwright.plans.sizing import create_local_df


def prediction_fit(
    df: DataFrame,
    actual: str,
    predicted: str,
    grid: int = 100,
    confidence: float = 0.95,
) -> DataFrame:
    """Fit a least-squares line of `predicted` on `actual` and evaluate it at `grid` points.

    The points span the range of `actual`. `band_low` and `band_high` are the confidence limits of
    the mean response. The result is empty for fewer than three pairs or a constant `actual`.
    """
    n, min_x, max_x, mean_x, mean_y, sxx, sxy, syy = (
        finite_pairs(df, actual, predicted)
        .agg(
            *count_min_max("x"),
            F.avg("x"),
            F.avg("y"),
            *(agg_func("y", "x") for agg_func in (F.regr_sxx, F.regr_sxy, F.regr_syy)),
        )
        .first()
    )
    schema = (
        "point INT, actual DOUBLE, fitted DOUBLE, band_low DOUBLE, band_high DOUBLE,"
        " slope DOUBLE, intercept DOUBLE"
    )
    if n < 3 or min_x == max_x:
        return create_local_df(df.sparkSession, [], schema)
    slope = sxy / sxx
    intercept = mean_y - slope * mean_x
    residual_variance = max(syy - slope * sxy, 0.0) / (n - 2)
    x = grid_point(F.col("id"), F.lit(min_x), F.lit(max_x), grid - 1)
    fitted = intercept + slope * x
    margin = student_critical(confidence, n - 2) * F.sqrt(
        residual_variance * (1 / n + (x - mean_x) ** 2 / sxx)
    )
    return df.sparkSession.range(grid).select(
        F.col("id").cast("int").alias("point"),
        x.alias("actual"),
        fitted.alias("fitted"),
        (fitted - margin).alias("band_low"),
        (fitted + margin).alias("band_high"),
        F.lit(slope).alias("slope"),
        F.lit(intercept).alias("intercept"),
    )
