"""The readmission dashboard: six views and a reference line, with two multi-select filters.

Admissions are pre-aggregated into additive totals per combination of dashboard dimensions. Every
view, every filter selection and the streaming refresh roll up these aggregates, so each scans the
admissions only once.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabwright.functions.bands import assign_band
from tabwright.functions.columns import ColumnOrName
from tabwright.functions.formats import format_measure
from tabwright.functions.numbers import finite_or_null
from tabwright.operators.aggregates import rate_with_reference
from tabwright.operators.filters import Selections, drop_nulls, filter_by_selections
from tabwright.operators.reshape import explode_structs, make_struct
from tabwright.plans.sizing import create_local_df
from tabwright.readmissions.schema import EXTRACT_SCHEMA, read_extract
from tabwright.sources.tables import scan_table, write_table
from tabwright.streaming.feeds import Feed

ALL = "All"

# Maps each age band to its inclusive lower bound.
AGE_BANDS = {"18-34": 18, "35-49": 35, "50-64": 50, "65-79": 65, "80+": 80}

# Selectable values for each of the two filters.
FILTERS = {
    "complication_risk": ("High", "Low", "Medium"),
    "initial_admin": (
        "Elective Admission",
        "Emergency Admission",
        "Observation Admission",
    ),
}

# Maps each view to its grouping dimension, if any, and the metric it displays.
VIEWS = {
    "patients_by_admission": ("initial_admin", "patients"),
    "charge_by_age": ("age_band", "average_charge"),
    "rate_by_risk": ("complication_risk", "readmission_rate"),
    "rate_by_service": ("services", "readmission_rate"),
    "average_charge": (None, "average_charge"),
    "readmission_rate": (None, "readmission_rate"),
}

VIEW_SCHEMA = "view_name STRING, member STRING, measure DOUBLE"


def _aggregate_by_dimensions(
    admissions: DataFrame, dimensions: Sequence[ColumnOrName]
) -> DataFrame:
    charge = finite_or_null("totalcharge")
    return admissions.groupBy(*dimensions).agg(
        F.count("*").alias("n_rows"),
        F.count("customer_id").alias("patients"),
        F.sum(charge).alias("charges"),
        F.count(charge).alias("n_charged"),
        F.count_if(F.col("readmis") == "Yes").alias("n_readmitted"),
        F.count("readmis").alias("n_known"),
    )


def _roll_up(aggregates: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregates.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("patients").alias("patients"),
        F.try_divide(F.sum("charges"), F.sum("n_charged")).alias("average_charge"),
        F.try_divide(F.sum("n_readmitted"), F.sum("n_known")).alias("readmission_rate"),
    )


def _aggregate_for_views(admissions: DataFrame) -> DataFrame:
    dimensions = [dimension for dimension, _ in VIEWS.values() if dimension]
    return _aggregate_by_dimensions(
        admissions.withColumn("age_band", assign_band("age", AGE_BANDS)), dimensions
    )


def _build_views(aggregates: DataFrame) -> DataFrame:
    view = F.col("view_name")
    members = [
        make_struct(view_name=name, member=F.col(dimension) if dimension else ALL)
        for name, (dimension, _) in VIEWS.items()
    ]
    measure = F.coalesce(
        *(F.when(view == name, F.col(metric)) for name, (_, metric) in VIEWS.items())
    )
    view_metrics = _roll_up(
        aggregates.select("*", explode_structs(members)), ["view_name", "member"]
    )

    # Each service's rate also feeds the reference line. Placeholder rows with a null measure keep
    # the three overall metrics in the result when the filters exclude all admissions.
    view_key = make_struct(view_name=view, member=F.col("member"))
    reference_key = make_struct(view_name="service_reference", member=ALL)
    output_keys = F.when(
        view == "rate_by_service", F.array(view_key, reference_key)
    ).otherwise(F.array(view_key))
    overall_views = ("average_charge", "readmission_rate", "service_reference")
    placeholders = create_local_df(
        aggregates.sparkSession,
        [(name, ALL, None) for name in overall_views],
        VIEW_SCHEMA,
    )
    return (
        view_metrics.select(F.inline(output_keys), measure.alias("measure"))
        .union(placeholders)
        .groupBy("view_name", "member")
        .agg(F.avg("measure").alias("measure"))
    )


def dashboard_metrics(
    admissions: DataFrame, selections: Selections | None = None
) -> DataFrame:
    """Compute the `measure` per `view_name` and `member`, applying the same filters to all views.

    Null is treated as a separate member. 'service_reference' is the unweighted mean of the
    per-service rates, which differs from the pooled 'readmission_rate'.
    """
    return _build_views(
        _aggregate_for_views(filter_by_selections(admissions, selections or {}))
    )


def run_dashboard(
    spark: SparkSession,
    source: str,
    risks: Sequence[str] | None = None,
    admission_types: Sequence[str] | None = None,
) -> DataFrame:
    """Compute all views for an extract. A filter with no selection keeps all rows."""
    selections = {"complication_risk": risks, "initial_admin": admission_types}
    return dashboard_metrics(read_extract(spark, source), selections)


def start_dashboard(
    spark: SparkSession, admissions: Feed, output: str
) -> StreamingQuery:
    """Start a stream that refreshes the stored, unfiltered views after each micro-batch."""
    return admissions.for_each_batch(
        _aggregate_for_views(admissions.read(spark, EXTRACT_SCHEMA)),
        output,
        lambda aggregates, _: write_table(_build_views(aggregates), f"{output}/views"),
        mode="complete",
    )


def read_current_views(spark: SparkSession, output: str) -> DataFrame:
    """Read the views most recently written by `start_dashboard`."""
    return scan_table(spark, f"{output}/views", VIEW_SCHEMA)


def compute_service_rates(admissions: DataFrame, selections: Selections) -> DataFrame:
    """Compute readmission counts and rates per service, with the mean rate across services."""
    filtered_df = filter_by_selections(admissions, selections)
    rates = rate_with_reference(filtered_df, ["services"], "readmis", "Yes")
    return rates.withColumnRenamed("n_positive", "n_readmitted")


def _matching_selections(name: str) -> Column:
    """Return the labels of all selections of filter `name` that include the row's value."""
    options = FILTERS[name]
    subsets = [
        subset
        for size in range(len(options))
        for subset in combinations(options, size + 1)
    ]
    labels = (F.when(F.col(name).isin(*subset), ",".join(subset)) for subset in subsets)
    return F.array_compact(F.array(F.lit(ALL), *labels))


def build_filter_cube(admissions: DataFrame) -> DataFrame:
    """Precompute both KPIs for every filter combination, so changing a filter needs no scan.

    A selection is 'All' or comma-separated values. Only 'All' includes nulls and unlisted values.
    """
    filter_cols = [
        F.when(F.col(name).isin(*FILTERS[name]), F.col(name)).alias(name)
        for name in FILTERS
    ]
    placeholders = create_local_df(
        admissions.sparkSession,
        [(*members, 0) for members in product(*FILTERS.values())],
        "complication_risk STRING, initial_admin STRING, n_rows BIGINT",
    )
    aggregates = (
        _aggregate_by_dimensions(admissions, filter_cols)
        .unionByName(placeholders, allowMissingColumns=True)
        .withColumn(
            "risk_selection", F.explode(_matching_selections("complication_risk"))
        )
        .withColumn(
            "admission_selection", F.explode(_matching_selections("initial_admin"))
        )
    )
    return _roll_up(aggregates, ["risk_selection", "admission_selection"]).drop(
        "patients"
    )


def format_kpis_by_zip(admissions: DataFrame) -> DataFrame:
    """Return the average charge and readmission rate per ZIP code, formatted for display."""
    return _roll_up(
        _aggregate_by_dimensions(drop_nulls(admissions, ["zip"]), ["zip"]), ["zip"]
    ).select(
        "zip",
        format_measure("zip", "zip").alias("zip_label"),
        "n_rows",
        format_measure("average_charge", "currency").alias("charge_label"),
        format_measure("readmission_rate", "percent").alias("rate_label"),
    )
