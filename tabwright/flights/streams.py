"""Streaming jobs for cleaning, slot aggregation and scoring. Each resumes from its checkpoint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabwright.flights.cleaning import (
    DEFAULT_AIRPORT,
    DEFAULT_MONTH,
    build_cleaning_steps,
)
from tabwright.flights.ingest import import_flights
from tabwright.flights.schema import FLIGHT_SCHEMA, REPORT_SCHEMAS, REQUEST_SCHEMA
from tabwright.flights.scoring import score_requests
from tabwright.flights.slots import filter_schedulable_flights
from tabwright.models.ridge_model import RidgeModel, load_model
from tabwright.operators.funnel import apply_filters
from tabwright.sources.merged_table import MergeOnReadTable
from tabwright.streaming.feeds import Feed, read_batches, write_batch
from tabwright.streaming.repeats import deduplicate_stream

_SLOT_KEY = ("origin", "year", "month", "dest", "hour_depart", "hour_arrive")
_SLOT_TOTALS_SCHEMA = (
    "origin STRING, year INT, month INT, dest STRING, hour_depart INT, hour_arrive INT,"
    " n_flights BIGINT, total_delay BIGINT"
)


def _read_cleaned_stream(
    spark: SparkSession, reports: Feed, airport: str | None, month: int | None
) -> DataFrame:
    flights = import_flights(reports.read(spark, REPORT_SCHEMAS[reports.file_format]))
    return deduplicate_stream(
        apply_filters(flights, build_cleaning_steps(airport, month))
    )


def start_cleaning(
    spark: SparkSession,
    reports: Feed,
    output: str,
    airport: str = DEFAULT_AIRPORT,
    month: int = DEFAULT_MONTH,
) -> StreamingQuery:
    """Append cleaned flights as reports arrive, deduplicating across micro-batches."""
    return reports.for_each_batch(
        _read_cleaned_stream(spark, reports, airport, month),
        output,
        lambda batch_df, batch_id: write_batch(batch_df, output, batch_id),
        mode="update",
    )


def read_cleaned_output(spark: SparkSession, output: str) -> DataFrame:
    """Read the flights written by `start_cleaning`."""
    return read_batches(spark, output, FLIGHT_SCHEMA)


def _get_slot_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    def sum_by_slot(totals: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n_flights", "total_delay"))
        return totals.groupBy(*_SLOT_KEY).agg(*sums)

    return MergeOnReadTable(spark, path, _SLOT_TOTALS_SCHEMA, sum_by_slot, _SLOT_KEY)


def start_slot_means(spark: SparkSession, reports: Feed, table: str) -> StreamingQuery:
    """Incrementally update monthly slot totals per origin. Each batch writes only changed slots."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = (
            filter_schedulable_flights(batch_df)
            .withColumnsRenamed({"org_airport": "origin", "dest_airport": "dest"})
            .select(
                *_SLOT_KEY,
                F.lit(1).alias("n_flights"),
                F.col("departure_delay").alias("total_delay"),
            )
        )
        _get_slot_table(batch_df.sparkSession, table).merge(totals, version=batch_id)

    flights = _read_cleaned_stream(spark, reports, airport=None, month=None)
    return reports.for_each_batch(flights, table, merge_batch, mode="update")


def read_slot_means(spark: SparkSession, table: str) -> DataFrame:
    """Return the flight count and mean delay per slot as of the latest `start_slot_means` batch."""
    mean_delay = (F.col("total_delay") / F.col("n_flights")).alias("mean_delay")
    return (
        _get_slot_table(spark, table).read().select(*_SLOT_KEY, "n_flights", mean_delay)
    )


def score_stream(
    spark: SparkSession, requests: Feed, model: RidgeModel, output: str
) -> StreamingQuery:
    """Append one response per incoming request to a Parquet directory."""
    return requests.append_to(
        score_requests(requests.read(spark, REQUEST_SCHEMA), model), output
    )


def start_scoring(
    spark: SparkSession, requests: Feed, model: str, output: str
) -> StreamingQuery:
    """Score incoming requests with a saved model, loaded once before the query starts."""
    return score_stream(spark, requests, load_model(spark, model), output)
