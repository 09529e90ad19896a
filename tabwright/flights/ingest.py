"""Ingest the raw on-time report."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabwright.flights.schema import (
    AIRPORT_COLUMNS,
    FLIGHT_SCHEMA,
    REPORT_COLUMNS,
    REPORT_SCHEMAS,
)
from tabwright.operators.columns import coerce_numeric, conform_schema, missing_columns
from tabwright.operators.profiling import ObservedCounts
from tabwright.plans.skew import ensure_min_partitions
from tabwright.sources.csv_files import read_saved_csv, read_typed_csv, write_csv
from tabwright.sources.files import is_file
from tabwright.sources.inputs import read_input
from tabwright.sources.reports import read_report, write_report


def _cast_integer_columns(flights: DataFrame) -> DataFrame:
    numeric_cols = [name for name in flights.columns if name not in AIRPORT_COLUMNS]
    return coerce_numeric(flights, numeric_cols)


def import_flights(raw_df: DataFrame) -> DataFrame:
    """Select and rename the expected columns, and cast the numeric ones to integers.

    No rows are dropped: unparseable numbers become null, and airport codes are left unchanged.
    """
    return _cast_integer_columns(conform_schema(raw_df, REPORT_COLUMNS))


def save_flights(
    flights: DataFrame, output: str, get_metadata: Callable[[], dict] = dict
) -> dict:
    """Overwrite `output` with the flights as CSV with a header, then write and return a report.

    The report contains the row count, null counts and any fields returned by `get_metadata`.
    """
    counts = ObservedCounts(flights)
    write_csv(counts.frame, output)
    return write_report(flights.sparkSession, output, counts.report() | get_metadata())


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `save_flights`, or a single CSV file with the imported schema.

    A partially written directory is treated as missing.
    """
    if is_file(spark, path):
        string_schema = FLIGHT_SCHEMA.replace("INT", "STRING")
        return _cast_integer_columns(
            read_typed_csv(spark, path, string_schema, multiline=False, strict=False)
        )
    dtypes = read_report(spark, path)["types"]
    return read_saved_csv(
        spark, path, ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())
    )


def read_report_file(
    spark: SparkSession, source: str, multiline: bool = False
) -> DataFrame:
    """Read a raw report from Parquet or CSV with a header, allowing missing expected columns."""
    return read_input(
        spark, source, REPORT_SCHEMAS["csv"], multiline=multiline, strict=False
    )


def run_import(
    spark: SparkSession, source: str, output: str, multiline: bool = False
) -> dict:
    """Import an on-time report from Parquet or CSV with a header, and return the import report.

    Missing expected columns trigger a warning, and the rest are kept. CSV files are split across
    tasks at line boundaries, so a multiline value is an error unless `multiline` is set.
    """
    raw_df = read_report_file(spark, source, multiline)
    missing_cols = missing_columns(raw_df, REPORT_COLUMNS)
    flights = import_flights(ensure_min_partitions(raw_df))
    return save_flights(flights, output, lambda: {"missing_columns": missing_cols})
