"""Chi-square tests of association between readmission and patient or stay characteristics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.contingency import chi_square_screen, chi_square_test
from tabwright.readmissions.schema import FACTORS, read_extract


def _format_for_display(results: DataFrame) -> DataFrame:
    return results.withColumns(
        {"dof": F.col("dof").cast("int"), "p_value": F.round("p_value", 6)}
    )


def run_factor_test(
    spark: SparkSession, source: str, factor: str = "overweight"
) -> DataFrame:
    """Test one factor against readmission; return observed and expected counts and the result."""
    return _format_for_display(
        chi_square_test(read_extract(spark, source), "readmis", factor)
    )


def run_factor_screen(
    spark: SparkSession, source: str, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Test each factor against readmission, one row each, with no multiple-testing correction."""
    return _format_for_display(
        chi_square_screen(read_extract(spark, source), factors, "readmis")
    )
