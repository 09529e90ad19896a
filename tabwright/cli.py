"""Command-line interface. Each job is a library function whose parameters become CLI arguments."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabwright.admissions import cleaning as admission_cleaning
from tabwright.admissions import queries as admission_queries
from tabwright.admissions.schema import RAW_SCHEMA
from tabwright.churn import preparation, regression
from tabwright.churn import queries as churn_queries
from tabwright.churn.schema import ACCOUNT_SCHEMA
from tabwright.errors import TabwrightError
from tabwright.exploration.report import run_exploration
from tabwright.flights import cleaning as flight_cleaning
from tabwright.flights import forecast, ingest, scoring, training, uploads, workflow
from tabwright.flights import queries as flight_queries
from tabwright.flights import streams as flight_streams
from tabwright.flights.schema import REPORT_SCHEMAS, REQUEST_SCHEMA
from tabwright.readmissions import association, dashboard
from tabwright.readmissions import preparation as extract_preparation
from tabwright.readmissions import queries as readmission_queries
from tabwright.readmissions.schema import EXTRACT_SCHEMA
from tabwright.records import catalog, incremental, normalize, patients, reports
from tabwright.records import queries as record_queries
from tabwright.records import streams as record_streams
from tabwright.records.schema import LISTING_SCHEMA, RECORD_SCHEMA, UPDATE_SCHEMA
from tabwright.session import build_session
from tabwright.sources.csv_files import write_csv
from tabwright.sources.inputs import INPUT_FORMAT, ensure_parquet_folder, names_parquet
from tabwright.sources.tables import write_table
from tabwright.streaming.feeds import Feed

# Input tables of each query module, with the schemas to apply when they are supplied as CSV.
_TABLE_SCHEMAS = {
    flight_queries: {
        "flights": REPORT_SCHEMAS["parquet"],
        "flight_files": "file_id BIGINT, file_name STRING, content STRING",
        "delay_requests": REQUEST_SCHEMA,
        "served_airports": "airport STRING, code INT",
        "served_weights": "term STRING, weight DOUBLE",
    },
    admission_queries: {admission_queries.TABLE: RAW_SCHEMA},
    readmission_queries: {readmission_queries.TABLE: EXTRACT_SCHEMA},
    churn_queries: {churn_queries.TABLE: ACCOUNT_SCHEMA},
    record_queries: {
        record_queries.RECORDS: RECORD_SCHEMA,
        record_queries.UPDATES: UPDATE_SCHEMA,
        record_queries.LISTINGS: LISTING_SCHEMA,
    },
}

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _TABLE_SCHEMAS
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

JOBS: dict[str, Callable] = {
    "explore": run_exploration,
    "flights-import": ingest.run_import,
    "flights-import-uploads": uploads.run_upload_import,
    "flights-clean": flight_cleaning.run_cleaning,
    "flights-load-months": flight_cleaning.run_monthly_load,
    "flights-clean-stream": flight_streams.start_cleaning,
    "delay-train": training.run_training,
    "delay-train-standardized": training.run_standardized_training,
    "delay-run": workflow.run_delay_workflow,
    "delay-train-per-origin": forecast.run_per_origin_training,
    "delay-forecast": forecast.run_forecast,
    "delay-score": scoring.run_scoring,
    "delay-score-stream": flight_streams.start_scoring,
    "delay-slots-stream": flight_streams.start_slot_means,
    "admissions-assess": admission_cleaning.run_assessment,
    "admissions-clean": admission_cleaning.run_cleaning,
    "readmission-prepare": extract_preparation.run_preparation,
    "readmission-dashboard": dashboard.run_dashboard,
    "readmission-dashboard-stream": dashboard.start_dashboard,
    "readmission-test": association.run_factor_test,
    "readmission-screen": association.run_factor_screen,
    "churn-prepare": preparation.run_preparation,
    "churn-classes": preparation.run_class_report,
    "churn-regress": regression.run_regression,
    "churn-summarize": regression.run_model_summary,
    "records-normalize": normalize.run_normalization,
    "records-load": incremental.run_incremental_load,
    "records-overview": reports.run_patient_overview,
    "records-device-report": reports.run_device_report,
    "records-export": reports.run_full_export,
    "catalog-load": catalog.run_catalog_load,
    "patients-upsert": patients.run_upsert,
    "patients-upsert-stream": record_streams.start_upserts,
    "tracker-links-stream": record_streams.start_linking,
}

_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "+"},
    Sequence[str] | None: {"nargs": "+"},
    Sequence[float]: {"nargs": "+", "type": float},
}


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    """Add a subcommand for `function`. Required parameters are positional; the rest are options."""
    description = inspect.getdoc(function)
    summary = description.partition("\n")[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.set_defaults(function=function)
    signature = inspect.signature(function)
    for parameter in list(signature.parameters.values())[1:]:
        kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {})
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **kwargs)
        else:
            option = "--" + parameter.name.replace("_", "-")
            kwargs = {
                **kwargs,
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            parser.add_argument(option, **kwargs)
        if parameter.annotation is Feed:
            parser.add_argument(
                "--file-format", choices=["parquet", "csv"], default="parquet"
            )
            parser.add_argument("--files-per-batch", type=int)
            parser.add_argument(
                "--interval", help="keep running, with a batch every '1 minute'"
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save", help="write the result here: Parquet if *.parquet, else CSV"
        )
    return parser


def _add_query_commands(subparsers, queries: Mapping[str, Callable]) -> None:
    query_parser = subparsers.add_parser(
        "query", help="Run a query on a folder of Parquet or CSV tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in queries.items():
        command = _add_command(query_subparsers, name, function)
        command.add_argument(
            "--null-text", help="what marks a missing value in CSV, such as NA"
        )


def build_parser(
    package: str,
    jobs: Mapping[str, Callable],
    queries: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build the argument parser for a package's jobs, with its queries nested under `query`."""
    parser = argparse.ArgumentParser(
        prog=package, description=sys.modules[package].__doc__
    )
    parser.add_argument(
        "--master", help="a Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark property",
    )
    parser.add_argument(
        "--input-format",
        choices=["parquet", "csv"],
        help="default: told from each input",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_command(subparsers, name, job)
    if queries:
        _add_query_commands(subparsers, queries)
    return parser


def _invoke_command(spark: SparkSession, args: argparse.Namespace) -> object:
    kwargs = {}
    for parameter in list(inspect.signature(args.function).parameters.values())[1:]:
        value = getattr(args, parameter.name)
        if parameter.annotation is Feed:
            value = Feed(value, args.file_format, args.files_per_batch, args.interval)
        elif parameter.name == "sf_dir":
            schemas = _TABLE_SCHEMAS[inspect.getmodule(args.function)]
            value = ensure_parquet_folder(spark, value, schemas, args.null_text)
        kwargs[parameter.name] = value
    return args.function(spark, **kwargs)


def _handle_result(result: object, save_path: str | None) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and save_path:
        (write_table if names_parquet(save_path) else write_csv)(result, save_path)
    elif isinstance(result, DataFrame):
        result.show(50, truncate=40)
    elif result is not None:
        print(json.dumps(result, indent=2))


def run(args: argparse.Namespace) -> int:
    """Run the command parsed by a `build_parser` parser and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tabwright").setLevel(logging.INFO)
    spark = build_session(args.master, dict(pair.split("=", 1) for pair in args.conf))
    if args.input_format:
        spark.conf.set(INPUT_FORMAT, args.input_format)
    try:
        _handle_result(_invoke_command(spark, args), getattr(args, "save", None))
    except TabwrightError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job or query and return the exit status."""
    return run(build_parser("tabwright", JOBS, QUERIES).parse_args(argv))
