"""Queries on the `subscribers` table in the source directory `sf_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.churn import preparation, regression
from tabwright.churn.schema import PII_COLUMNS
from tabwright.models.diagnostics import ols_fit_summary
from tabwright.models.encoding import dummy_rows
from tabwright.models.ols import (
    backward_elimination,
    compare_models,
    fitted_residuals,
    vif,
)
from tabwright.operators.aggregates import group_count, group_mean
from tabwright.operators.columns import project_columns, select_numeric
from tabwright.operators.correlation import correlation_matrix, correlation_with
from tabwright.operators.density import kernel_density, violin_density
from tabwright.operators.distributions import (
    box_stats,
    describe,
    histogram,
    scatter_grid,
)
from tabwright.plans.workspace import new_work_dir
from tabwright.sources.tables import load_table, table_path

TABLE = "subscribers"

CHART_BINS = 30

CONTINUOUS_MEASURES = (
    "income",
    "outage_sec_perweek",
    "tenure",
    "monthlycharge",
    "bandwidth_gb_year",
)


def _load_numeric_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return select_numeric(
        project_columns(load_table(spark, sf_dir, TABLE), drop=PII_COLUMNS)
    )


def _load_design_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return regression.build_design_table(load_table(spark, sf_dir, TABLE))


def income_class_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count accounts per internet service in five income classes and return the saved report."""
    output = f"{new_work_dir(spark, 'churn')}/income_classes"
    return preparation.run_class_report(spark, table_path(sf_dir, TABLE), output)


def churn_service_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count accounts per internet service."""
    return group_count(
        load_table(spark, sf_dir, TABLE), ["internetservice"], "caseorder"
    )


def churn_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return count, mean, standard deviation, min, max and exact quartiles per non-PII numeric column."""
    return describe(_load_numeric_columns(spark, sf_dir))


def churn_correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pairwise correlations of the non-PII numeric columns."""
    return correlation_matrix(_load_numeric_columns(spark, sf_dir))


def churn_charge_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the correlation of each non-PII numeric column with the monthly charge."""
    return correlation_with(_load_numeric_columns(spark, sf_dir), "monthlycharge")


def churn_mean_charge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean monthly charge for churned and retained accounts."""
    means_df = group_mean(load_table(spark, sf_dir, TABLE), ["churn"], "monthlycharge")
    return means_df.withColumnRenamed("mean", "mean_charge")


def churn_charge_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a histogram of monthly charges."""
    return histogram(load_table(spark, sf_dir, TABLE), "monthlycharge", CHART_BINS)


def churn_charge_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the kernel density estimate of monthly charges, also scaled to overlay the histogram."""
    density_df = kernel_density(load_table(spark, sf_dir, TABLE), ["monthlycharge"])
    histogram_area = F.col("n") * (F.col("max_value") - F.col("min_value")) / CHART_BINS
    scaled_count = (F.col("density") * histogram_area).alias("scaled_count")
    return density_df.select("point", "x", "density", scaled_count)


def churn_densities_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate each continuous column's density from binned values, accurate enough to plot."""
    density_df = kernel_density(
        load_table(spark, sf_dir, TABLE), CONTINUOUS_MEASURES, approximate=True
    )
    return density_df.select("column_name", "point", "x", "bandwidth", "density")


def churn_tenure_box(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return box-plot statistics for tenure."""
    return box_stats(load_table(spark, sf_dir, TABLE), ["tenure"])


def churn_charge_boxes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return box-plot statistics for the monthly charge by internet service."""
    stats_df = box_stats(
        load_table(spark, sf_dir, TABLE), ["monthlycharge"], ["internetservice"]
    )
    return stats_df.drop("column_name")


def churn_bandwidth_violin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return density curves and quartiles of annual bandwidth for churned and retained accounts."""
    violin_df = violin_density(
        load_table(spark, sf_dir, TABLE), ["bandwidth_gb_year"], ["churn"]
    )
    return violin_df.select("churn", "point", "x", "density", "n", "q1", "median", "q3")


def churn_scatter_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a 2D histogram of monthly charge against tenure for each churn class."""
    accounts_df = load_table(spark, sf_dir, TABLE)
    grid_df = scatter_grid(
        accounts_df, "tenure", "monthlycharge", CHART_BINS, ["churn"]
    )
    return grid_df.toDF("churn", "tenure_bin", "charge_bin", "n")


def churn_dummies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dummy-encode four categorical columns in long format, inferring levels from the data."""
    cols = ["contract", "internetservice", "gender", "churn"]
    return dummy_rows(load_table(spark, sf_dir, TABLE), cols, keep=["caseorder"])


def churn_prepare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare the account features for regression and return the saved result."""
    output = f"{new_work_dir(spark, 'churn')}/prepared"
    return preparation.run_preparation(spark, table_path(sf_dir, TABLE), output)


def churn_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the coefficient tables of the full and reduced churn models."""
    output = new_work_dir(spark, "churn-regression")
    return regression.run_regression(spark, table_path(sf_dir, TABLE), output)


def churn_model_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare both models by R-squared, F-statistic, likelihood and information criteria."""
    return compare_models(
        spark, regression.fit_models(_load_design_table(spark, sf_dir))
    )


def churn_model_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the saved summary of both models, including residual diagnostics and their p-values."""
    output = new_work_dir(spark, "churn-summary")
    return regression.run_model_summary(spark, table_path(sf_dir, TABLE), output)


def churn_backward_elimination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run backward elimination on the full model, refitting after each term is dropped."""
    return backward_elimination(
        spark, regression.fit_full_model(_load_design_table(spark, sf_dir))
    )


def churn_vif(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the variance inflation factor of each predictor, a measure of multicollinearity."""
    return vif(_load_design_table(spark, sf_dir), regression.PREDICTORS)


def churn_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each account's fitted value and residual under both models."""
    design_df = _load_design_table(spark, sf_dir)
    actual = F.col(regression.RESPONSE).alias("actual")
    residuals_df = fitted_residuals(design_df, regression.fit_models(design_df))
    return residuals_df.select("model", "caseorder", actual, "fitted", "residual")


def churn_residual_diagnostics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full model's residual shape, normality and autocorrelation, and its condition number."""
    design_df = _load_design_table(spark, sf_dir)
    return ols_fit_summary(
        design_df, regression.fit_full_model(design_df), order_by="caseorder"
    )


def churn_residual_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a robust LOWESS curve of residuals against fitted values to show each model's lack of fit."""
    return regression.compute_residual_trends(_load_design_table(spark, sf_dir))
