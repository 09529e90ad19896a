"""Ordinary least squares with classical inference.

A single scan computes the moments of the response and predictors. Refits on a subset of terms and
variance inflation factors are derived from those moments without rescanning the data.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.errors import DataError
from tabwright.functions.columns import as_column
from tabwright.operators.filters import filter_finite_rows
from tabwright.operators.moments import Moments, joint_moments
from tabwright.operators.reshape import explode_structs, make_struct
from tabwright.operators.tails import (
    SIGNIFICANCE_LEVEL,
    student_critical,
    student_two_sided,
)
from tabwright.plans.sizing import create_local_df

CONST = "const"

# A term is collinear if the other terms leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True, eq=False)
class LinearFit:
    """A linear regression of `response` on `terms`, over the rows summarized by `moments`."""

    moments: Moments
    response: str
    terms: tuple[str, ...]
    coefficients: np.ndarray
    inverse_gram: np.ndarray
    rss: float
    tss: float

    @property
    def n(self) -> int:
        return self.moments.n

    @property
    def dof(self) -> int:
        return self.n - len(self.terms)

    @property
    def std_errors(self) -> np.ndarray:
        return np.sqrt(np.diag(self.inverse_gram) * self.rss / self.dof)

    @property
    def t_values(self) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(
                self.coefficients == 0, 0.0, self.coefficients / self.std_errors
            )

    @property
    def p_values(self) -> np.ndarray:
        return np.array([student_two_sided(t, self.dof) for t in self.t_values])

    @property
    def mean_residual(self) -> float:
        """The mean of the residuals, which is zero if the model has an intercept."""
        if CONST in self.terms:
            return 0.0
        means = self.moments.select([*self.terms, self.response]).mean
        return float(means[-1] - means[:-1] @ self.coefficients)

    def refit(self, terms: Sequence[str]) -> "LinearFit":
        """Refit the model on the same rows with different terms."""
        return _solve(self.moments, self.response, terms)

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the rows where every column in `moments` is finite."""
        return filter_finite_rows(df, self.moments.names)

    def prediction(self) -> Column:
        """Return an expression for the fitted value, which is 0 if the model has no terms."""
        value = F.lit(0.0)
        for term, coefficient in zip(self.terms, self.coefficients.tolist()):
            value += (
                coefficient
                if term == CONST
                else coefficient * as_column(term).cast("double")
            )
        return value


def ols_fit(
    df: DataFrame, y: str, xs: Sequence[str], intercept: bool = True
) -> LinearFit:
    """Fit OLS on the rows where `y` and all `xs` are finite. The intercept term is 'const'."""
    return _solve(joint_moments(df, [*xs, y]), y, [CONST, *xs] if intercept else xs)


def _solve(moments: Moments, response: str, terms: Sequence[str]) -> LinearFit:
    if moments.n <= len(terms):
        raise DataError(f"{moments.n} rows are too few for {len(terms)} terms")
    predictors = [term for term in terms if term != CONST]
    model_moments = moments.select([*predictors, response])
    cross_products = model_moments.scatter if CONST in terms else model_moments.gram
    inverse = _inverse(cross_products[:-1, :-1], predictors)
    coefficients = inverse @ cross_products[:-1, -1]
    tss = float(cross_products[-1, -1])
    rss = max(tss - float(coefficients @ cross_products[:-1, -1]), 0.0)
    if CONST in terms:
        x_means = model_moments.mean[:-1]
        coefficients = np.append(
            model_moments.mean[-1] - x_means @ coefficients, coefficients
        )
        uncentering_matrix = np.vstack([-x_means, np.eye(len(x_means))])
        inverse = uncentering_matrix @ inverse @ uncentering_matrix.T
        inverse[0, 0] += 1 / moments.n
        predictors = [CONST, *predictors]
    return LinearFit(
        moments, response, tuple(predictors), coefficients, inverse, rss, tss
    )


def _scale_to_unit_diagonal(
    cross_products: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Normalize a cross-product matrix so that differing column scales do not lose precision."""
    norms = np.sqrt(np.diag(cross_products))
    scale = np.outer(*[np.where(norms > 0, norms, 1.0)] * 2)
    return cross_products / scale, scale


def _inverse(cross_products: np.ndarray, names: Sequence[str]) -> np.ndarray:
    scaled, scale = _scale_to_unit_diagonal(cross_products)
    if np.any(np.linalg.eigvalsh(scaled) < _COLLINEARITY_TOLERANCE):
        raise DataError(f"the terms {list(names)} are linearly dependent")
    return np.linalg.inv(scaled) / scale


def insignificant_terms(fit: LinearFit, alpha: float = SIGNIFICANCE_LEVEL) -> list[str]:
    """Return the terms whose two-sided p-value is at least `alpha`."""
    return [term for term, p_value in zip(fit.terms, fit.p_values) if p_value >= alpha]


def prune_by_pvalue(
    fit: LinearFit, alpha: float = SIGNIFICANCE_LEVEL, *, keep_intercept: bool = False
) -> LinearFit:
    """Drop all insignificant terms at once and refit. By default the intercept may be dropped."""
    dropped = set(insignificant_terms(fit, alpha)) - (
        {CONST} if keep_intercept else set()
    )
    return fit.refit([term for term in fit.terms if term not in dropped])


def backward_elimination(
    spark: SparkSession, fit: LinearFit, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Drop the least significant term and refit until all remaining terms are significant.

    Returns one row per initial term, with statistics from the last fit that included it.
    `dropped_in_round` is null for retained terms.
    """
    rows = []
    while insignificant_terms(fit, alpha):
        drop_idx = int(np.argmin(np.abs(fit.t_values)))
        term = fit.terms[drop_idx]
        rows.append(
            (term, len(rows) + 1, fit.coefficients[drop_idx], fit.t_values[drop_idx])
        )
        fit = fit.refit([other for other in fit.terms if other != term])
    rows += [
        (term, None, *stats)
        for term, *stats in zip(fit.terms, fit.coefficients, fit.t_values)
    ]
    schema = "term STRING, dropped_in_round INT, coefficient DOUBLE, t_value DOUBLE"
    return create_local_df(spark, rows, schema)


def ols_coefficients(
    spark: SparkSession, fits: Mapping[str, LinearFit], confidence: float = 0.95
) -> DataFrame:
    """Return the coefficients of each `model` with t-values, p-values and confidence intervals."""
    rows = []
    for model, fit in fits.items():
        margins = student_critical(confidence, fit.dof) * fit.std_errors
        columns = fit.coefficients, fit.std_errors, fit.t_values, fit.p_values
        interval = fit.coefficients - margins, fit.coefficients + margins
        rows += [(model, *row) for row in zip(fit.terms, *columns, *interval)]
    return create_local_df(
        spark,
        rows,
        "model STRING, term STRING, coefficient DOUBLE, std_error DOUBLE, t_value DOUBLE,"
        " p_value DOUBLE, ci_low DOUBLE, ci_high DOUBLE",
    )


def compare_models(spark: SparkSession, fits: Mapping[str, LinearFit]) -> DataFrame:
    """Return R-squared, the F-statistic, Gaussian log-likelihood, AIC and BIC for each `model`.

    Models with no terms are skipped. R-squared is uncentered for a model without an intercept.
    """
    stats_df = create_local_df(
        spark,
        [
            (model, fit.n, len(fit.terms), int(CONST in fit.terms), fit.rss, fit.tss)
            for model, fit in fits.items()
            if fit.terms
        ],
        "model STRING, n_rows BIGINT, n_terms INT, constants INT, rss DOUBLE, tss DOUBLE",
    )
    n, k, n_constants, rss, tss = map(F.col, stats_df.columns[1:])
    r2 = 1 - F.try_divide(rss, tss)
    log_likelihood = -n / 2 * (F.log(2 * math.pi * rss / n) + 1)
    return stats_df.select(
        "model",
        n,
        k,
        r2.alias("r2"),
        (1 - (1 - r2) * (n - n_constants) / (n - k)).alias("adj_r2"),
        F.try_divide((tss - rss) * (n - k), rss * (k - n_constants)).alias(
            "f_statistic"
        ),
        log_likelihood.alias("log_likelihood"),
        (2 * k - 2 * log_likelihood).alias("aic"),
        (k * F.log(n) - 2 * log_likelihood).alias("bic"),
    )


def fitted_residuals(df: DataFrame, fits: Mapping[str, LinearFit]) -> DataFrame:
    """Explode each valid row into one row per `model`, with its `fitted` value and `residual`.

    The fits must be refits of one another, so that they use the same rows.
    """
    first_fit = next(iter(fits.values()))
    predictions = [
        make_struct(model=model, fitted=fit.prediction()) for model, fit in fits.items()
    ]
    return (
        first_fit.rows_of(df)
        .select("*", explode_structs(predictions))
        .withColumn("residual", as_column(first_fit.response) - F.col("fitted"))
    )


def vif(df: DataFrame, xs: Sequence[str]) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each `term`, including 'const'.

    The VIF is 1 / (1 - R-squared) from regressing the term on all the others. It is null for a
    perfectly collinear term.
    """
    moments = joint_moments(df, xs)
    factors = [_variance_inflation(moments.scatter, i) for i in range(len(xs))]
    rows = [
        (CONST, _variance_inflation(moments.gram_with_constant, 0)),
        *zip(xs, factors),
    ]
    return create_local_df(df.sparkSession, rows, "term STRING, vif DOUBLE")


def _variance_inflation(cross_products: np.ndarray, term_idx: int) -> float | None:
    scaled, _ = _scale_to_unit_diagonal(cross_products)
    other_idx = np.delete(np.arange(len(scaled)), term_idx)
    correlations = scaled[other_idx, term_idx]
    weights = np.linalg.lstsq(
        scaled[np.ix_(other_idx, other_idx)],
        correlations,
        rcond=_COLLINEARITY_TOLERANCE / 10,
    )[0]
    unexplained = scaled[term_idx, term_idx] - correlations @ weights
    return max(1 / unexplained, 1.0) if unexplained > _COLLINEARITY_TOLERANCE else None
