"""Queries on the `readmissions` table in the source directory `sf_dir`."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.aggregates import mean_by_band
from tabwright.operators.categories import value_shares
from tabwright.operators.contingency import crosstab, crosstab_margins
from tabwright.operators.correlation import correlation_with
from tabwright.operators.distributions import (
    describe,
    histogram,
    histogram_auto,
    scatter_grid,
)
from tabwright.plans.workspace import new_work_dir
from tabwright.readmissions import association, dashboard, preparation
from tabwright.sources.tables import load_table, table_path
from tabwright.streaming.feeds import Feed

TABLE = "readmissions"

# Filter selections for acute care: unplanned admissions with an elevated risk of complications.
ACUTE_CARE = {
    "complication_risk": ("High", "Medium"),
    "initial_admin": ("Emergency Admission", "Observation Admission"),
}

MEASURES = ("totalcharge", "additional_charges", "vitd_levels")


def readmission_prepare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalise time zones, save the extract and its category levels, and return the extract."""
    output = new_work_dir(spark, "extract")
    return preparation.run_preparation(spark, table_path(sf_dir, TABLE), output)


def readmission_category_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the levels and codes of the prepared extract's categorical columns."""
    return preparation.get_category_levels(load_table(spark, sf_dir, TABLE))


def readmission_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute all dashboard views with no filters applied."""
    return dashboard.run_dashboard(spark, table_path(sf_dir, TABLE))


def readmission_dashboard_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all dashboard views once the streaming query has processed every admission."""
    output = new_work_dir(spark, "dashboard")
    dashboard.start_dashboard(
        spark, Feed(table_path(sf_dir, TABLE)), output
    ).awaitTermination()
    return dashboard.read_current_views(spark, output)


def readmission_rate_by_service(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the acute care readmission rate per service, with the mean rate across services."""
    return dashboard.compute_service_rates(load_table(spark, sf_dir, TABLE), ACUTE_CARE)


def readmission_filter_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the average charge and readmission rate for all 64 filter combinations."""
    return dashboard.build_filter_cube(load_table(spark, sf_dir, TABLE))


def readmission_kpis_by_zip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the average charge and readmission rate per ZIP code, formatted for display."""
    return dashboard.format_kpis_by_zip(load_table(spark, sf_dir, TABLE))


def readmission_overweight_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a chi-square test of independence between readmission and being overweight."""
    return association.run_factor_test(spark, table_path(sf_dir, TABLE))


def readmission_factor_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a chi-square test against readmission for each categorical factor."""
    return association.run_factor_screen(spark, table_path(sf_dir, TABLE))


def overweight_gender_crosstab(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-tabulate overweight by gender, with row, column and grand totals."""
    return crosstab_margins(load_table(spark, sf_dir, TABLE), "overweight", "gender")


def overweight_gender_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows per combination of observed gender and overweight values, for a stacked bar chart."""
    return crosstab(
        load_table(spark, sf_dir, TABLE), "gender", "overweight", wide=False
    )


def readmission_category_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute marital, complication risk, gender and overweight shares for bar and donut charts."""
    cols = ["marital", "complication_risk", "gender", "overweight"]
    return value_shares(load_table(spark, sf_dir, TABLE), cols)


def readmission_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary statistics for both charge columns and the vitamin D level."""
    return describe(load_table(spark, sf_dir, TABLE), MEASURES)


def charge_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a 20-bin density histogram of total charges."""
    return histogram(load_table(spark, sf_dir, TABLE), "totalcharge", 20, density=True)


def additional_charge_histogram_auto(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a histogram of additional charges, choosing the number of bins from the data."""
    return histogram_auto(load_table(spark, sf_dir, TABLE), "additional_charges")


def additional_charge_by_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean additional charge for each dashboard age band."""
    admissions = load_table(spark, sf_dir, TABLE)
    return mean_by_band(admissions, "age", dashboard.AGE_BANDS, "additional_charges")


def vitamin_d_charge_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin vitamin D levels against additional charges into counts on a 30 by 30 grid."""
    grid = scatter_grid(
        load_table(spark, sf_dir, TABLE), "additional_charges", "vitd_levels", 30
    )
    return grid.toDF("charge_bin", "vitamin_d_bin", "n")


def vitamin_d_charge_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation of each charge column with the vitamin D level."""
    charge_cols = ["totalcharge", "additional_charges"]
    return correlation_with(
        load_table(spark, sf_dir, TABLE), "vitd_levels", charge_cols
    )
