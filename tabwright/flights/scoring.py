"""Validate and score delay requests. Invalid requests get an error status and never fail the job.

`status` is the first match among 'missing_field', 'unknown_airport', 'departure_' or 'arrival_'
followed by the time parsing error ('format', 'hour', 'minute'), and 'ok'.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.flights.schema import REQUEST_SCHEMA
from tabwright.flights.training import DELAY_DESIGN
from tabwright.functions.text import normalize_code
from tabwright.functions.times import parse_hhmm_strict
from tabwright.models.encoding import lookup_codes
from tabwright.models.ridge_model import LEVEL_WEIGHTS, RidgeModel, load_model
from tabwright.sources.inputs import read_input
from tabwright.sources.tables import write_table

REQUEST_FIELDS = ("arrival_airport", "departure_time", "arrival_time")


def build_served_model(airports: DataFrame, weights: DataFrame) -> RidgeModel:
    """Build a linear model from dictionary (airport, code) and weight (term, weight) tables."""
    dictionary = airports.select(F.col("airport").alias("level"), "code")
    return RidgeModel.from_terms(DELAY_DESIGN, None, dictionary, weights)


def _normalize_requests(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {
            "dest_airport": normalize_code("arrival_airport"),
            "departure": parse_hhmm_strict("departure_time"),
            "arrival": parse_hhmm_strict("arrival_time"),
        }
    )


def _validation_status(is_known_airport: Column) -> Column:
    has_missing_field = F.greatest(*(F.isnull(name) for name in REQUEST_FIELDS))
    return F.coalesce(
        F.when(has_missing_field, "missing_field").when(
            ~is_known_airport, "unknown_airport"
        ),
        F.concat(F.lit("departure_"), "departure.fault"),
        F.concat(F.lit("arrival_"), "arrival.fault"),
        F.lit("ok"),
    )


def validate_requests(requests: DataFrame, airports: DataFrame) -> DataFrame:
    """Add a `status` column to the requests, using a model's dictionary table (airport, code)."""
    dictionary = airports.select(F.col("airport").alias("level"), "code")
    encoded_df = lookup_codes(
        _normalize_requests(requests), "dest_airport", dictionary, "dest_code"
    )
    return encoded_df.select(
        *requests.columns, _validation_status(F.isnotnull("dest_code")).alias("status")
    )


def summarize_validation(requests: DataFrame, airports: DataFrame) -> DataFrame:
    """Count rows and distinct requests by received date and status."""
    return (
        validate_requests(requests, airports)
        .groupBy(F.col("received_at").cast("date").alias("request_date"), "status")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("request_id").alias("n_requests"),
        )
    )


def score_requests(requests: DataFrame, model: RidgeModel) -> DataFrame:
    """Return one response per request in a batch or streaming DataFrame.

    Responses include the normalized airport code and the original time strings. The times in
    seconds and the prediction (minutes, rounded to two decimals) are null unless the status is
    'ok'. Only a very large model requires a shuffle.
    """
    is_ok = F.col("status") == "ok"
    return (
        model.with_level_weights(_normalize_requests(requests))
        .withColumn("status", _validation_status(F.isnotnull(LEVEL_WEIGHTS)))
        .withColumn("hour_depart", F.when(is_ok, F.col("departure.seconds")))
        .withColumn("hour_arrive", F.when(is_ok, F.col("arrival.seconds")))
        .select(
            "request_id",
            F.col("dest_airport").alias("arrival_airport"),
            "departure_time",
            "arrival_time",
            "status",
            F.col("hour_depart").alias("departure_seconds"),
            F.col("hour_arrive").alias("arrival_seconds"),
            F.round(model.prediction(), 2).alias("predicted_departure_delay_minutes"),
        )
    )


def run_scoring(spark: SparkSession, source: str, model: str, output: str) -> None:
    """Score a file or table of requests with a saved model, overwriting the responses."""
    loaded_model = load_model(spark, model)
    write_table(
        score_requests(read_input(spark, source, REQUEST_SCHEMA), loaded_model), output
    )
