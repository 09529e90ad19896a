"""Prediction error metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import as_columns
from tabwright.functions.numbers import finite_or_null


def regression_metrics(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `mse` and `rmse` per group, over the `n` rows where both values are finite."""
    error = finite_or_null(predicted) - finite_or_null(actual)
    mse = F.avg(error * error)
    return df.groupBy(*as_columns(by)).agg(
        F.count(error).alias("n"), mse.alias("mse"), F.sqrt(mse).alias("rmse")
    )
