"""Job reports, stored in the output folder in a file that Spark's readers ignore."""

import json
import logging

from pyspark.sql import SparkSession

from tabwright.sources.files import read_json, write_json

log = logging.getLogger(__name__)

REPORT_FILE = "_report.json"


def write_report(spark: SparkSession, folder: str, report: dict) -> dict:
    """Log and save a report. Jobs write it last, so it also serves as a completion marker."""
    log.info("%s: %s", folder, json.dumps(report))
    write_json(spark, f"{folder}/{REPORT_FILE}", report)
    return report


def read_report(spark: SparkSession, folder: str) -> dict:
    """Read the report of the job that wrote `folder`."""
    return read_json(spark, f"{folder}/{REPORT_FILE}")
