"""Pearson correlations over pairwise-complete rows. `r` is null where a column is constant."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.numbers import finite_or_null, is_finite
from tabwright.operators.columns import numeric_columns
from tabwright.operators.moments import pair_moments
from tabwright.operators.reshape import (
    COLUMN_INDEX,
    melt_finite_values,
    with_column_names,
)
from tabwright.plans.sizing import create_local_df


def _pearson(
    cross_products: Column, sum_squares_a: Column, sum_squares_b: Column
) -> Column:
    r = F.try_divide(cross_products, F.sqrt(sum_squares_a * sum_squares_b))
    return F.when(F.abs(r) > 1, F.signum(r)).otherwise(r).alias("r")


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Compute `n` and `r` for every ordered pair of `cols` (default: all numeric columns)."""
    cols = numeric_columns(df) if cols is None else cols
    column_pairs = create_local_df(
        df.sparkSession,
        [
            (col_a, col_b, min(i, j), max(i, j))
            for i, col_a in enumerate(cols)
            for j, col_b in enumerate(cols)
        ],
        "column_a STRING, column_b STRING, a BIGINT, b BIGINT",
    )
    return column_pairs.join(pair_moments(df, cols), ["a", "b"], "left").select(
        "column_a",
        "column_b",
        F.coalesce("n", F.lit(0)).alias("n"),
        _pearson(F.col("products"), F.col("squares_a"), F.col("squares_b")),
    )


def correlation_with(
    df: DataFrame, target: str, cols: Sequence[str] | None = None
) -> DataFrame:
    """Compute `n` and `r` of each of `cols` with `target`. Cost is linear in the column count."""
    cols = numeric_columns(df) if cols is None else cols
    valid_df = df.filter(is_finite(target)).withColumn(
        "_target", finite_or_null(target)
    )
    r = _pearson(
        F.covar_pop("value", "_target"), F.var_pop("value"), F.var_pop("_target")
    )
    grouped = melt_finite_values(valid_df, cols, keep=["_target"]).groupBy(COLUMN_INDEX)
    return with_column_names(
        grouped.agg(F.count("*").alias("n"), r), cols, with_empty=True
    )
