"""Data quality assessment and cleaning jobs for raw admissions."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.admissions.schema import CATEGORICAL_COLUMNS, FLAG_COLUMNS, RAW_SCHEMA
from tabwright.operators.categories import category_levels
from tabwright.operators.imputation import impute
from tabwright.operators.profiling import ObservedCounts, profile_columns
from tabwright.operators.recoding import normalize_timezones, recode_values, to_boolean
from tabwright.plans.concurrency import run_concurrently
from tabwright.sources.csv_files import read_saved_csv, write_csv
from tabwright.sources.inputs import read_input
from tabwright.sources.reports import write_report
from tabwright.sources.tables import write_table

# Impute the mean for roughly symmetric columns, the median for skewed ones and the mode for binary ones.
FILL_METHODS = {
    "age": "mean",
    "income": "mean",
    "children": "median",
    "initial_days": "median",
    "overweight": "mode",
    "anxiety": "mode",
    "soft_drink": "mode",
}

# Maps each gender response to its short code.
GENDER_CODES = {"Female": "F", "Male": "M", "Prefer not to answer": "NP"}


def read_admissions(spark: SparkSession, source: str) -> DataFrame:
    """Read raw admissions from Parquet, or CSV with a header, 'NA' nulls and an optional index column."""
    return read_input(spark, source, RAW_SCHEMA, reused=True, null_text="NA")


def run_assessment(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Profile raw admissions and report which columns have missing or duplicate values."""
    profile_df = profile_columns(read_admissions(spark, source))
    column_stats = [row.asDict() for row in profile_df.collect()]
    report = {
        "with_missing": [
            stats["column_name"] for stats in column_stats if stats["n_missing"]
        ],
        "with_repeats": [
            stats["column_name"] for stats in column_stats if stats["has_repeats"]
        ],
        "columns": column_stats,
    }
    write_report(spark, output, report)
    return profile_df


def recode_admissions(raw_df: DataFrame) -> DataFrame:
    """Map genders to short codes, normalize time zones and convert flag columns to boolean."""
    return (
        raw_df.transform(recode_values, "gender", GENDER_CODES)
        .transform(normalize_timezones, "timezone")
        .transform(to_boolean, FLAG_COLUMNS)
    )


def clean_records(raw_df: DataFrame) -> DataFrame:
    """Impute missing values using `FILL_METHODS`, then recode. No rows are dropped."""
    return recode_admissions(impute(raw_df, FILL_METHODS))


def run_cleaning(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Clean raw admissions, write them and return the saved result.

    Writes `cleaned` (CSV with a header), `levels` (the levels of its categorical columns) and a
    report of each column's type and remaining null count to `output`.
    """
    raw_df = read_admissions(spark, source)

    def write_cleaned() -> ObservedCounts:
        counts = ObservedCounts(clean_records(raw_df))
        write_csv(counts.frame, f"{output}/cleaned")
        return counts

    def write_levels() -> None:
        levels_df = category_levels(
            recode_admissions(raw_df), ["gender", "timezone", *CATEGORICAL_COLUMNS]
        )
        write_table(levels_df, f"{output}/levels")

    counts, _ = run_concurrently(spark, [write_cleaned, write_levels])
    write_report(spark, output, counts.report())
    return read_saved_csv(spark, f"{output}/cleaned", counts.frame.schema)
