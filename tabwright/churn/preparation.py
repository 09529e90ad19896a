"""Feature preparation for the churn regression, and the income class report."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabwright.churn.schema import PII_COLUMNS, COLUMN_RENAMES, read_accounts
from tabwright.functions.numbers import log1p_transform
from tabwright.models.encoding import dummy_columns
from tabwright.models.scaling import standard_scale
from tabwright.operators.aggregates import banded_counts
from tabwright.operators.columns import (
    non_finite_to_null,
    project_columns,
    rename_columns,
)
from tabwright.sources.csv_files import read_saved_csv, write_csv

# Expected levels of each dummy-encoded column. The first is the reference level and gets no dummy.
DUMMY_LEVELS = {
    "contract": ("Month-to-month", "One year", "Two Year"),
    "internet_service": ("DSL", "Fiber Optic", "None"),
    "gender": ("Female", "Male", "Nonbinary"),
    "churn": ("No", "Yes"),
}

SCALED_COLUMNS = ("tenure", "monthly_charge", "bandwidth_gb_year")

INCOME_CLASSES = (
    "lower_class",
    "lower_middle",
    "middle",
    "upper_middle",
    "upper_class",
)

# Inclusive lower bounds on annual income for the second through fifth classes.
INCOME_BIN_EDGES = (30_000.0, 60_000.0, 100_000.0, 150_000.0)


def _dummy_name(column: str, level: str) -> str:
    return f"{column}_" + re.sub(r"\W+", "_", level.lower())


def prepare_features(accounts_df: DataFrame) -> DataFrame:
    """Drop PII columns, rename, dummy-encode, standardize and add `log_monthly_charge`.

    The log transform is applied to the standardized charge, so the result is null for charges one
    or more standard deviations below the mean.
    """
    return (
        accounts_df.transform(project_columns, drop=PII_COLUMNS)
        .transform(rename_columns, COLUMN_RENAMES)
        .transform(standard_scale, SCALED_COLUMNS)
        .transform(non_finite_to_null, ["income", "outage_sec_perweek"])
        .transform(dummy_columns, DUMMY_LEVELS, naming=_dummy_name)
        .withColumn("log_monthly_charge", log1p_transform("monthly_charge"))
    )


def run_preparation(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Prepare features, overwrite `output` as CSV with a header and return the saved result."""
    features_df = prepare_features(read_accounts(spark, source, reused=True))
    write_csv(features_df, output)
    return read_saved_csv(spark, output, features_df.schema)


def run_class_report(
    spark: SparkSession,
    source: str,
    output: str,
    column: str = "income",
    cuts: Sequence[float] = INCOME_BIN_EDGES,
) -> DataFrame:
    """Count accounts per internet service in five bins of `column` and write the counts as CSV."""
    lower_bounds = dict(zip(INCOME_CLASSES, [float("-inf"), *cuts], strict=True))
    report_df = banded_counts(
        read_accounts(spark, source), ["internetservice"], column, lower_bounds
    )
    write_csv(report_df, output)
    return read_saved_csv(spark, output, report_df.schema)
