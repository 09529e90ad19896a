"""Diagnostics for the assumptions of a least-squares fit."""

import math
from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.columns import as_column
from tabwright.models.ols import CONST, LinearFit, compare_models
from tabwright.operators.tails import chi_square_tail, f_tail
from tabwright.plans.concurrency import run_concurrently
from tabwright.plans.sizing import create_local_df

# Consecutive rows are compared within buckets spanning this many key bits, which caps each window
# partition at 65,536 rows.
_RUN_BITS = 16

# P-values below this threshold are reported as 0.
_MIN_P_VALUE = 1e-300

_SUMMARY_COUNTS_SCHEMA = (
    "model STRING, n_rows BIGINT, n_terms INT, df_model INT, df_residual BIGINT"
)
_SUMMARY_STATISTICS = (
    *("r2", "adj_r2", "f_statistic", "f_p_value", "log_likelihood", "aic", "bic"),
    *(
        "skewness",
        "kurtosis",
        "omnibus",
        "omnibus_p_value",
        "jarque_bera",
        "jarque_bera_p_value",
    ),
    *("durbin_watson", "condition_number"),
)


def ols_fit_summary(df: DataFrame, fit: LinearFit, order_by: str) -> DataFrame:
    """Summarize residual shape, normality, autocorrelation and the condition number in one row.

    `order_by` is a unique integer column that defines the row order. Skewness and kurtosis use
    population moments, and a normal distribution has kurtosis 3.
    """
    residual = as_column(fit.response) - fit.prediction()
    valid_df = fit.rows_of(df)
    # Spark's `skewness` and `kurtosis` would duplicate the large prediction expression in every
    # aggregate update expression.
    m2, m3, m4 = (F.avg((residual - fit.mean_residual) ** power) for power in (2, 3, 4))
    shape_df = valid_df.agg(F.try_divide(m3, m2**1.5), F.try_divide(m4, m2**2))
    diffs_df = squared_successive_differences(valid_df, residual, order_by)
    (skewness, kurtosis), (sum_sq_diffs,) = run_concurrently(
        df.sparkSession, [shape_df.first, diffs_df.first]
    )
    has_skewness = skewness is not None
    row = (
        fit.n,
        skewness,
        kurtosis,
        fit.n / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4) if has_skewness else None,
        omnibus_statistic(fit.n, skewness, kurtosis) if has_skewness else None,
        sum_sq_diffs / fit.rss if fit.rss else None,
        condition_number(fit),
    )
    return create_local_df(
        df.sparkSession,
        [row],
        "n_rows BIGINT, skewness DOUBLE, kurtosis DOUBLE, jarque_bera DOUBLE, omnibus DOUBLE,"
        " durbin_watson DOUBLE, condition_number DOUBLE",
    )


def summarize_models(
    df: DataFrame, fits: Mapping[str, LinearFit], order_by: str
) -> DataFrame:
    """Return goodness-of-fit metrics and `ols_fit_summary` diagnostics, one row per `model`.

    Models with no terms are skipped. The F, omnibus and Jarque-Bera statistics include p-values.
    """
    spark = df.sparkSession

    def summarize(metrics: dict) -> tuple:
        fit = fits[metrics["model"]]
        row = metrics | ols_fit_summary(df, fit, order_by).first().asDict()
        n_predictors = len(set(fit.terms) - {CONST})
        tests = {
            "f_p_value": ("f_statistic", lambda f: f_tail(f, n_predictors, fit.dof)),
            "omnibus_p_value": ("omnibus", partial(chi_square_tail, dof=2)),
            "jarque_bera_p_value": ("jarque_bera", partial(chi_square_tail, dof=2)),
        }
        for name, (statistic, survival_fn) in tests.items():
            p_value = None if row[statistic] is None else survival_fn(row[statistic])
            row[name] = 0.0 if p_value and p_value < _MIN_P_VALUE else p_value
        counts = row["model"], fit.n, len(fit.terms), n_predictors, fit.dof
        return *counts, *(row[name] for name in _SUMMARY_STATISTICS)

    tasks = [
        partial(summarize, row.asDict())
        for row in compare_models(spark, fits).collect()
    ]
    schema = ", ".join(
        [_SUMMARY_COUNTS_SCHEMA, *(f"{name} DOUBLE" for name in _SUMMARY_STATISTICS)]
    )
    return create_local_df(spark, run_concurrently(spark, tasks), schema)


def squared_successive_differences(
    df: DataFrame, value: Column, order_by: str
) -> DataFrame:
    """Sum the squared successive differences of `value` into a single-row `total`.

    `order_by` must be a unique integer key. A global `lag` would sort all rows in one task.
    Instead, rows are bucketed by the high bits of the key, and each bucket is aggregated to its
    first value, last value and partial sum. Buckets are then merged the same way, level by level,
    until all key bits are consumed.
    """
    buckets_df = df.select(
        as_column(order_by).cast("bigint").alias("key"),
        value.alias("first"),
        value.alias("last"),
        F.lit(0.0).alias("total"),
    )
    diff = F.col("first") - F.lag("last").over(Window.partitionBy("run").orderBy("key"))
    for remaining_bits in range(64, 0, -_RUN_BITS):
        bucket_id = (
            F.shiftright("key", _RUN_BITS)
            if remaining_bits > _RUN_BITS
            else F.isnull("key")
        )
        buckets_df = (
            buckets_df.withColumn("run", bucket_id)
            .withColumn("total", F.col("total") + F.coalesce(diff**2, F.lit(0.0)))
            .groupBy("run")
            .agg(
                F.min_by("first", "key").alias("first"),
                F.max_by("last", "key").alias("last"),
                F.sum("total").alias("total"),
            )
            .withColumnRenamed("run", "key")
        )
    return buckets_df.select("total")


def omnibus_statistic(n: int, skewness: float, kurtosis: float) -> float | None:
    """Return the D'Agostino-Pearson K-squared statistic, or None for fewer than eight values.

    The two z-scores follow D'Agostino, Belanger and D'Agostino (1990).
    """
    if n < 8:
        return None
    scaled_skew = skewness * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2 = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2_minus_1 = math.sqrt(2 * (beta2 - 1)) - 2
    z_skew = math.asinh(scaled_skew * math.sqrt(w2_minus_1 / 2)) / math.sqrt(
        math.log1p(w2_minus_1) / 2
    )

    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardized = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    sqrt_beta1 = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    sqrt_beta1 *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    shape = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + math.sqrt(1 + 4 / sqrt_beta1**2))
    ratio = (1 - 2 / shape) / (1 + standardized * math.sqrt(2 / (shape - 4)))
    z_kurtosis = (1 - 2 / (9 * shape) - math.cbrt(ratio)) / math.sqrt(2 / (9 * shape))
    return z_skew**2 + z_kurtosis**2


def condition_number(fit: LinearFit) -> float | None:
    """Return the ratio of the largest to the smallest singular value of the design matrix.

    The smallest is computed from the inverse Gram matrix so it is not lost to rounding error.
    """
    if not fit.terms:
        return None
    moments = fit.moments.select([term for term in fit.terms if term != CONST])
    gram = moments.gram_with_constant if CONST in fit.terms else moments.gram
    return math.sqrt(
        np.linalg.eigvalsh(gram)[-1] * np.linalg.eigvalsh(fit.inverse_gram)[-1]
    )
