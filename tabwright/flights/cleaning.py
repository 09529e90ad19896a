"""Clean imported flights and load them into a table partitioned by year and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.flights.ingest import read_flights, save_flights
from tabwright.flights.schema import FLIGHT_SCHEMA
from tabwright.operators.columns import require_columns
from tabwright.operators.funnel import (
    Deduplicate,
    Filter,
    ObservedFunnel,
    Step,
    apply_steps,
)
from tabwright.sources.tables import overwrite_partitions, scan_table

DEFAULT_AIRPORT = "LAX"
DEFAULT_MONTH = 1


def build_cleaning_steps(
    airport: str | None = DEFAULT_AIRPORT, month: int | None = DEFAULT_MONTH
) -> list[Step]:
    """Build the steps that filter by origin and month, deduplicate and drop null departures.

    Pass None for `airport` or `month` to skip that filter.
    """
    steps: list[Step] = []
    if airport is not None:
        steps.append(Filter("airport", F.col("org_airport") == airport))
    if month is not None:
        steps.append(Filter("month", F.col("month") == month))
    return [
        *steps,
        Deduplicate("duplicates"),
        Filter("null_delay", F.col("departure_delay").isNotNull()),
        Filter("null_schedule", F.col("scheduled_departure").isNotNull()),
    ]


def clean_flights(
    flights: DataFrame,
    airport: str | None = DEFAULT_AIRPORT,
    month: int | None = DEFAULT_MONTH,
) -> DataFrame:
    """Apply the steps from `build_cleaning_steps` to imported flights."""
    return apply_steps(flights, build_cleaning_steps(airport, month))


def run_cleaning(
    spark: SparkSession,
    source: str,
    output: str,
    airport: str = DEFAULT_AIRPORT,
    month: int = DEFAULT_MONTH,
) -> dict:
    """Clean a saved import for training, and report per-step row counts and null counts.

    The cleaned rows and the step counts are computed in a single scan of the import.
    """
    flights = read_flights(spark, source)
    require_columns(
        flights, ["org_airport", "month", "departure_delay", "scheduled_departure"]
    )
    funnel = ObservedFunnel(flights, build_cleaning_steps(airport, month))
    return save_flights(funnel.frame, output, lambda: {"steps": funnel.report()})


def overwrite_monthly_partitions(flights: DataFrame, table: str) -> None:
    """Clean flights from all origins and overwrite only the matching year/month partitions."""
    overwrite_partitions(
        clean_flights(flights, airport=None, month=None), table, ["year", "month"]
    )


def run_monthly_load(spark: SparkSession, source: str, table: str) -> None:
    """Load a saved import into the month-partitioned table. The load is idempotent."""
    overwrite_monthly_partitions(read_flights(spark, source), table)


def compute_monthly_totals(spark: SparkSession, table: str) -> DataFrame:
    """Return the flight count, distinct origin count and total departure delay per month."""
    return (
        scan_table(spark, table, FLIGHT_SCHEMA)
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("org_airport").alias("n_origins"),
            F.sum("departure_delay").alias("total_delay"),
        )
    )
