"""Validate and import uploaded CSV reports, each stored with its own header in a `content` column.

Lines end in LF or CRLF, and multiline fields are not supported. Columns are matched by exact
header name.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.flights.schema import AIRPORT_COLUMNS, REPORT_COLUMNS
from tabwright.functions.csv_text import parse_csv_fields, split_csv_lines
from tabwright.functions.numbers import parse_integer
from tabwright.operators.constraints import check_single_period
from tabwright.plans.skew import shuffle_partitions, ensure_min_partitions
from tabwright.settings import LARGE_FILE_BYTES
from tabwright.sources.tables import scan_table, write_table

log = logging.getLogger(__name__)


class UploadImportResult(NamedTuple):
    """The persisted result of an import: flights, rejected lines and files with missing columns."""

    flights: DataFrame
    rejected: DataFrame
    warnings: DataFrame


def _parse_lines(files: DataFrame) -> DataFrame:
    """Return one row per line, including the header, with its `fields` and file header metadata.

    An empty file yields one row with a null `line_number`. Only lines from large files are
    repartitioned, so that no single task has to parse an entire large file.
    """
    files = files.select("file_id", "content")
    is_large = F.octet_length("content") > LARGE_FILE_BYTES.get(files.sparkSession)
    small_file_lines = _split_files(ensure_min_partitions(files).filter(~is_large))
    large_file_lines = _split_files(files.filter(is_large)).repartition(
        shuffle_partitions(files)
    )
    return small_file_lines.union(large_file_lines).withColumn(
        "fields", parse_csv_fields("line")
    )


def _split_files(files: DataFrame) -> DataFrame:
    header = F.coalesce(
        parse_csv_fields(F.get("lines", 0)), F.array().cast("array<string>")
    )
    positions = [
        F.array_position("header", name).cast("int") - 1 for name in REPORT_COLUMNS
    ]
    missing = [
        F.when(~F.array_contains("header", name), name) for name in REPORT_COLUMNS
    ]
    return (
        files.select("file_id", split_csv_lines("content").alias("lines"))
        .withColumn("header", header)
        .select(
            "file_id",
            "lines",
            F.size("header").alias("n_columns"),
            F.array(*positions).alias("positions"),
            F.concat_ws(",", *missing).alias("missing_columns"),
        )
        .select("*", F.posexplode_outer("lines").alias("line_number", "line"))
        .drop("lines")
    )


def _is_data_line() -> Column:
    return F.col("line_number") > 0


def _has_too_many_fields() -> Column:
    """Flag lines with extra fields, or with malformed quoting that makes them unparseable."""
    return F.col("fields").isNull() | (F.array_size("fields") > F.col("n_columns"))


def _build_flight_columns() -> dict[str, Column]:
    """Build the flight column expressions, which are null for headers and rejected lines."""
    columns = {}
    for index, name in enumerate(REPORT_COLUMNS.values()):
        field = F.get("fields", F.col("positions")[index])
        value = (
            F.when(field != "", field)
            if name in AIRPORT_COLUMNS
            else parse_integer(field)
        )
        columns[name] = F.when(_is_data_line() & ~_has_too_many_fields(), value)
    return columns


def check_headers(files: DataFrame) -> DataFrame:
    """Count each file's columns, data lines, short and long lines, and list its missing columns."""
    is_short = F.array_size("fields") < F.col("n_columns")
    return (
        _parse_lines(files)
        .groupBy("file_id", "n_columns", "missing_columns")
        .agg(
            F.count_if(_is_data_line()).alias("n_lines"),
            F.count_if(_is_data_line() & is_short).alias("short_lines"),
            F.count_if(_is_data_line() & _has_too_many_fields()).alias("long_lines"),
        )
        .select(
            "file_id",
            "n_columns",
            "n_lines",
            "short_lines",
            "long_lines",
            "missing_columns",
        )
    )


def check_periods(files: DataFrame) -> DataFrame:
    """Check that each file covers a single month, as training requires, and report that month."""
    return check_single_period(
        _parse_lines(files).withColumns(_build_flight_columns()),
        "year",
        "month",
        ["file_id"],
    )


def import_uploads(files: DataFrame, output: str) -> UploadImportResult:
    """Import all files in one scan, overwriting `output` with one partition per outcome."""
    outcome = (
        F.when(_is_data_line() & _has_too_many_fields(), "rejected")
        .when(_is_data_line(), "flight")
        .when(F.col("missing_columns") != "", "warning")
    )
    lines = _parse_lines(files).select(
        "file_id",
        "line_number",
        *(value.alias(name) for name, value in _build_flight_columns().items()),
        F.when(outcome == "rejected", F.col("line")).alias("line"),
        F.when(outcome == "warning", F.col("missing_columns")).alias("missing_columns"),
        F.coalesce(outcome, F.lit("header")).alias("outcome"),
    )
    output_df = write_table(lines, output, partition_by=["outcome"])

    def read_partition(name: str, *columns: str) -> DataFrame:
        return output_df.filter(F.col("outcome") == name).select("file_id", *columns)

    warnings = read_partition("warning", "missing_columns")
    # Log once per distinct set of missing columns, so at most once per subset of the 12 columns.
    for missing, count in sorted(warnings.groupBy("missing_columns").count().collect()):
        log.warning(
            "%d file(s) lack %s; see %s/outcome=warning", count, missing, output
        )
    flights = read_partition("flight", *REPORT_COLUMNS.values())
    return UploadImportResult(
        flights, read_partition("rejected", "line_number", "line"), warnings
    )


def run_upload_import(spark: SparkSession, source: str, output: str) -> dict:
    """Import a Parquet table of uploaded files and return the row count for each outcome."""
    result = import_uploads(scan_table(spark, source), output)
    return {name: df.count() for name, df in result._asdict().items()}
