"""Train a delay model per origin and month, and forecast with the latest prior model."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.errors import MissingInputError
from tabwright.flights.cleaning import clean_flights
from tabwright.flights.ingest import import_flights, read_report_file
from tabwright.flights.slots import SLOT_TIME_COLUMNS, build_slots
from tabwright.flights.training import (
    TRAIN_TEST_ROLES,
    DEFAULT_ALPHA,
    DELAY_DESIGN,
    MODEL_GROUP_COLUMNS,
)
from tabwright.functions.times import hhmm_to_seconds
from tabwright.models.ridge import ridge_by_group
from tabwright.operators.columns import coerce_numeric, project_columns
from tabwright.plans.concurrency import write_together
from tabwright.plans.sizing import checkpoint_and_measure
from tabwright.plans.skew import broadcast_or_skew_join
from tabwright.sources.inputs import read_input
from tabwright.sources.reports import read_report, write_report
from tabwright.sources.tables import scan_table

# Report columns that are known before departure, followed by their numeric subset.
SCHEDULE_COLUMNS = (
    *("year", "month", "day_of_month", "carrier", "flight_num"),
    *("origin", "dest", "crs_dep_time", "crs_arr_time"),
)
_NUMERIC_COLUMNS = (
    "year",
    "month",
    "day_of_month",
    "flight_num",
    "crs_dep_time",
    "crs_arr_time",
)

_PERIOD_KEY = ["origin", "year", "month"]
_MODEL_KEY = ["origin", "model_year", "model_month"]


def train_per_origin(
    cleaned_flights: DataFrame, output: str, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Fit and save one model per origin and month; return metrics for those with test slots.

    Writes two tables under `output`: `models`, with one row per model, and `destinations`, with
    each model's destination dictionary and weights. The report acts as a completion marker and
    stays empty until both tables are fully written.
    """
    spark = cleaned_flights.sparkSession
    slots = build_slots(cleaned_flights, by=MODEL_GROUP_COLUMNS)
    slots = slots.withColumnRenamed("org_airport", "origin")
    models, levels = ridge_by_group(
        slots, DELAY_DESIGN, alpha, _PERIOD_KEY, TRAIN_TEST_ROLES
    )
    write_report(spark, output, {})
    saved_tables = write_together(
        spark, {"models": models, "destinations": levels}, output
    )
    write_report(spark, output, {"alpha": alpha, "order": DELAY_DESIGN.order})
    evaluated_models = saved_tables["models"].filter(F.map_contains_key("n", "test"))
    return evaluated_models.select(
        *_PERIOD_KEY,
        F.col("n")["train"].alias("train_slots"),
        F.col("n")["test"].alias("test_slots"),
        F.col("n_levels").alias("destinations"),
        F.col("mse")["test"].alias("test_mse"),
        F.sqrt(F.col("mse")["test"]).alias("test_rmse"),
    )


def _get_latest_prior_models(flights: DataFrame, models: DataFrame) -> DataFrame:
    """Return the latest model from an earlier month for each origin and month.

    Each window partition holds only one row per month.
    """
    model = F.expr("struct(year AS model_year, month AS model_month, shared)")
    periods = (
        flights.select(*_PERIOD_KEY)
        .distinct()
        .join(models.select(*_PERIOD_KEY, model.alias("model")), _PERIOD_KEY, "full")
    )
    window = Window.partitionBy("origin").orderBy("year", "month")
    latest_model = F.last("model", True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return periods.withColumn("model", latest_model).select(*_PERIOD_KEY, "model.*")


def forecast_delays(flights: DataFrame, model_dir: str) -> DataFrame:
    """Return each flight's `SCHEDULE_COLUMNS`, model period, `status` and `predicted` delay.

    Each flight uses the latest model in `model_dir` for its origin from before the flight's
    month. The status is the first match among 'no_model', 'missing_field', 'unknown_airport',
    'bad_time' and 'ok'. Only 'ok' rows have a prediction.
    """
    spark = flights.sparkSession
    flights = project_columns(flights, SCHEDULE_COLUMNS)
    if not read_report(spark, model_dir):
        raise MissingInputError(f"the models in {model_dir} were not saved completely")
    prior_models = checkpoint_and_measure(
        _get_latest_prior_models(flights, scan_table(spark, f"{model_dir}/models"))
    )
    destinations = scan_table(spark, f"{model_dir}/destinations").select(
        *_PERIOD_KEY, "level", "own"
    )
    weights = checkpoint_and_measure(destinations.toDF(*_MODEL_KEY, "dest", "own"))
    joined_df = broadcast_or_skew_join(
        broadcast_or_skew_join(flights, prior_models, _PERIOD_KEY, "left"),
        weights,
        [*_MODEL_KEY, "dest"],
        "left",
    )

    time_cols = ("crs_dep_time", "crs_arr_time")
    status = (
        F.when(F.isnull("shared"), "no_model")
        .when(F.greatest(*map(F.isnull, ("dest", *time_cols))), "missing_field")
        .when(F.isnull("own"), "unknown_airport")
        .when(F.greatest(*map(F.isnull, SLOT_TIME_COLUMNS)), "bad_time")
        .otherwise("ok")
    )
    prediction = DELAY_DESIGN.value(F.col("shared"), F.col("own"))
    return (
        joined_df.withColumns(
            dict(zip(SLOT_TIME_COLUMNS, map(hhmm_to_seconds, time_cols)))
        )
        .withColumn("status", status)
        .withColumn("predicted", F.when(F.col("status") == "ok", prediction))
        .select(*SCHEDULE_COLUMNS, "model_year", "model_month", "status", "predicted")
    )


def run_per_origin_training(
    spark: SparkSession,
    source: str,
    output: str,
    alpha: float = DEFAULT_ALPHA,
    multiline: bool = False,
) -> DataFrame:
    """Train and save a model for each origin and month in a raw report; return test metrics."""
    flights = import_flights(read_report_file(spark, source, multiline))
    return train_per_origin(
        clean_flights(flights, airport=None, month=None), output, alpha
    )


def run_forecast(
    spark: SparkSession, source: str, models: str, multiline: bool = False
) -> DataFrame:
    """Forecast each flight's delay in a schedule or report using the saved per-origin models."""
    schema = ", ".join(f"{name} STRING" for name in SCHEDULE_COLUMNS)
    flights = read_input(spark, source, schema, multiline=multiline, strict=False)
    return forecast_delays(
        coerce_numeric(project_columns(flights, SCHEDULE_COLUMNS), _NUMERIC_COLUMNS),
        models,
    )
