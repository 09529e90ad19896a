"""Contingency tables and chi-square tests of independence. Rows with a null level are excluded."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import as_column, quote_identifier
from tabwright.operators.categories import cross_join_levels
from tabwright.operators.filters import drop_nulls
from tabwright.operators.reshape import melt
from tabwright.operators.tails import SIGNIFICANCE_LEVEL, chi_square_tail
from tabwright.plans.sizing import create_local_df, checkpoint_and_measure

MARGIN_LABEL = "All"


class ChiSquareResult(NamedTuple):
    """Result of a chi-square test. `rejected` is false if a variable has fewer than two levels."""

    n: int = 0
    chi_square: float = 0.0
    dof: int = 0
    p_value: float = 1.0
    rejected: bool = False


def _pair_counts(df: DataFrame, factors: Sequence[str], outcome: str) -> DataFrame:
    """Return the `observed` count per `factor`, factor level (`row`) and outcome level (`col`)."""
    pairs = melt(df, factors, "string", [outcome]).toDF("col", "factor", "row")
    grouped = drop_nulls(pairs).groupBy(
        "factor", "row", F.col("col").cast("string").alias("col")
    )
    return checkpoint_and_measure(grouped.agg(F.count("*").alias("observed"))).frame


def _marginal_totals(counts: DataFrame, axis: str, by: Sequence[str] = ()) -> DataFrame:
    return counts.groupBy(*by, axis).agg(F.sum("observed").alias(f"{axis}_total"))


def _densify_counts(counts: DataFrame) -> DataFrame:
    """Return every pair of levels with its marginal totals, filling missing counts with 0."""
    grid = cross_join_levels(
        _marginal_totals(counts, "row"), _marginal_totals(counts, "col")
    )
    return grid.join(counts, ["row", "col"], "left").fillna({"observed": 0})


def crosstab(df: DataFrame, row: str, col: str, *, wide: bool = True) -> DataFrame:
    """Cross-tabulate two columns over all levels in the data, with 0 for unobserved pairs.

    Wide format has one count column per level of `col`. Long format has one row per pair with
    its count `n`, so it supports any number of levels.
    """
    if not wide:
        cells = _densify_counts(_pair_counts(df, [row], col))
        return cells.select("row", "col", "observed").toDF(row, col, "n")
    counts = (
        drop_nulls(df, [row, col])
        .groupBy(as_column(row))
        .pivot(quote_identifier(col))
        .count()
    )
    # Use positional names for fillna: levels that differ only in case are ambiguous column names.
    return (
        counts.toDF(*map(str, range(len(counts.columns))))
        .fillna(0)
        .toDF(*counts.columns)
    )


def crosstab_margins(df: DataFrame, row: str, col: str) -> DataFrame:
    """Return crosstab counts `n` in long format, with marginal totals labelled 'All'.

    `kind` is 'cell', 'row_total', 'column_total' or 'grand_total', which distinguishes the totals
    from a level that happens to be named 'All'.
    """
    counts = _pair_counts(df, [row], col)
    cells = _densify_counts(counts)
    margins = cells.groupingSets([["row", "col"], ["row"], ["col"]], "row", "col").agg(
        F.sum("observed").alias("n")
    )
    grand_total = counts.agg(F.coalesce(F.sum("observed"), F.lit(0)).alias("n"))
    has_row = F.col("row").isNotNull()
    has_col = F.col("col").isNotNull()
    kind = (
        F.when(has_row & has_col, "cell")
        .when(has_row, "row_total")
        .when(has_col, "column_total")
        .otherwise("grand_total")
    )
    return margins.unionByName(grand_total, allowMissingColumns=True).select(
        kind.alias("kind"),
        F.coalesce("row", F.lit(MARGIN_LABEL)).alias(row),
        F.coalesce("col", F.lit(MARGIN_LABEL)).alias(col),
        "n",
    )


def _chi_square_from_counts(
    counts: DataFrame, correction: bool, alpha: float
) -> dict[str, ChiSquareResult]:
    """Run a chi-square test per `factor` on sparse counts, without materializing empty cells.

    An empty cell contributes its expected count to the statistic, and the expected counts sum to
    n. A row's empty cells therefore contribute the row total minus the expected counts of its
    non-empty cells. Only one row per factor is broadcast or collected.
    """
    observed, n = F.col("observed"), F.col("n")
    col_totals = _marginal_totals(counts, "col", ["factor"])
    factor_totals = col_totals.groupBy("factor").agg(
        F.sum("col_total").alias("n"), F.count("*").alias("n_cols")
    )
    row_proportion = F.col("row_total") / n
    expected = row_proportion * F.col("col_total")

    def sum_observed_terms(yates_offset: float) -> Column:
        residual = F.greatest(F.abs(observed - expected) - yates_offset, F.lit(0.0))
        return F.sum(residual * residual / expected)

    def sum_empty_terms(yates_offset: float) -> Column:
        empty_expected = row_proportion * (n - F.sum("col_total"))
        residual = F.greatest(empty_expected - yates_offset, F.lit(0.0))
        return F.coalesce(F.try_divide(residual * residual, empty_expected), F.lit(0.0))

    dof = (F.count("*") - 1) * (F.col("n_cols") - 1)
    use_yates = (dof == 1) & F.lit(correction)
    statistic = (
        F.when(dof == 0, 0.0).when(use_yates, F.sum("yates")).otherwise(F.sum("plain"))
    )
    statistics = (
        counts.join(_marginal_totals(counts, "row", ["factor"]), ["factor", "row"])
        .join(col_totals, ["factor", "col"])
        .join(F.broadcast(factor_totals), "factor")
        .groupBy("factor", "n", "n_cols", "row", "row_total")
        .agg(
            (sum_observed_terms(0.0) + sum_empty_terms(0.0)).alias("plain"),
            (sum_observed_terms(0.5) + sum_empty_terms(0.5)).alias("yates"),
        )
        .groupBy("factor", "n", "n_cols")
        .agg(statistic.alias("chi_square"), dof.alias("dof"))
    )
    results = {}
    for row in statistics.collect():
        p_value = chi_square_tail(row["chi_square"], row["dof"])
        results[row["factor"]] = ChiSquareResult(
            row["n"], row["chi_square"], row["dof"], p_value, p_value < alpha
        )
    return results


def chi_square_screen(
    df: DataFrame,
    factors: Sequence[str],
    outcome: str,
    correction: bool = True,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Test each factor against the outcome in a single scan, returning one row per `factor`.

    `correction` applies Yates' continuity correction to 2x2 tables.
    """
    results = _chi_square_from_counts(
        _pair_counts(df, factors, outcome), correction, alpha
    )
    return create_local_df(
        df.sparkSession,
        [(factor, *results.get(factor, ChiSquareResult())) for factor in factors],
        "factor STRING, n BIGINT, chi_square DOUBLE, dof BIGINT, p_value DOUBLE, rejected BOOLEAN",
    )


def chi_square_test(
    df: DataFrame,
    a: str,
    b: str,
    correction: bool = True,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Return the `observed` and `expected` counts per pair of levels, with the test result."""
    counts = _pair_counts(df, [a], b)
    result = _chi_square_from_counts(counts, correction, alpha).get(
        a, ChiSquareResult()
    )
    return _densify_counts(counts).select(
        F.col("row").alias(a),
        F.col("col").alias(b),
        "observed",
        F.try_divide(
            F.col("row_total").cast("double") * F.col("col_total"), F.lit(result.n)
        ).alias("expected"),
        F.lit(result.chi_square).alias("chi_square"),
        F.lit(result.dof).cast("bigint").alias("dof"),
        F.lit(result.p_value).alias("p_value"),
        F.lit(result.rejected).alias("rejected"),
    )
