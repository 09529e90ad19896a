"""Reports on patients, their devices and the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.text import concat_label
from tabwright.operators.filters import filter_below, filter_below_as_text
from tabwright.operators.joins import (
    bridge_join,
    join_group_count,
    left_join_cast_keys,
    left_join_chain,
)
from tabwright.operators.ordering import rank_rows, sort_rows
from tabwright.operators.reshape import union_with_label
from tabwright.plans.workspace import checkpoint, stage_as_parquet
from tabwright.records.schema import CATALOG_COLUMNS, DETAIL_TABLES, PATIENT_DETAILS
from tabwright.records.store import Tables, read_tables

SHORT_BATTERY_DAYS = 5

_BATTERY_LIFE_COLUMN = "average_battery_life"

# Alias of each detail table's id column in the full export.
_EXPORT_ID_COLUMNS = {
    "medical_conditions": "condition_id",
    "medications": "medication_id",
    "allergies": "allergy_id",
    "appointments": "appointment_id",
}

# Name of each child table's row count column in the patient overview.
_COUNT_COLUMNS = {
    "medical_conditions": "n_conditions",
    "medications": "n_medications",
    "allergies": "n_allergies",
    "appointments": "n_appointments",
    "trackers": "n_trackers",
}


def build_device_report(tables: Tables) -> DataFrame:
    """Return one row per patient and combination of their details and devices, sorted by name.

    Tracker links are joined to devices before the detail joins fan out the rows.
    """
    devices = tables["fitness_records"].select(
        F.col("id").alias("fitness_record_id"),
        concat_label("brand_name", "model_name").alias("device_model"),
    )
    patient_devices = bridge_join(
        tables["trackers"].drop("id"), devices, "fitness_record_id", "left"
    )
    detail_tables = [tables[name].drop("id") for name in DETAIL_TABLES]
    patients = tables["patients"].select("patient_id", "name", "date_of_birth")
    child_tables = [*detail_tables, patient_devices.drop("fitness_record_id")]
    return left_join_chain(patients, child_tables, "patient_id", order_by="name").drop(
        "patient_id"
    )


def build_full_export(tables: Tables) -> DataFrame:
    """Return all columns of all seven tables per patient, comparing join keys as strings.

    Rows are sorted by `name_rank`, the case-insensitive dense rank of the name. Names are ranked
    before the joins fan out the patient rows.
    """
    ranked_patients = rank_rows(
        tables["patients"], F.lower("name"), "name_rank", dense=True
    )
    patients = stage_as_parquet(ranked_patients, "ranked-patients")
    links = tables["trackers"].withColumn(
        "listing", F.col("fitness_record_id").cast("string")
    )
    listings = tables["fitness_records"].withColumn(
        "listing", F.col("id").cast("string")
    )
    patient_devices = bridge_join(
        links.withColumnRenamed("id", "tracker_id"),
        listings.drop("id"),
        "listing",
        "left",
    ).drop("listing")
    detail_tables = [
        tables[name].withColumnRenamed("id", id_col)
        for name, id_col in _EXPORT_ID_COLUMNS.items()
    ]
    return left_join_cast_keys(
        patients, [*detail_tables, patient_devices], "patient_id", "name_rank"
    ).select(
        "name_rank",
        "id",
        "patient_id",
        *PATIENT_DETAILS,
        *(
            name
            for table, id_col in _EXPORT_ID_COLUMNS.items()
            for name in (id_col, DETAIL_TABLES[table][1])
        ),
        "tracker_id",
        "fitness_record_id",
        *CATALOG_COLUMNS.values(),
    )


def build_patient_overview(tables: Tables) -> DataFrame:
    """Return each patient row with its row count per child table and last appointment date."""
    count_exprs = [
        F.count_if(F.col("table_name") == t).alias(name)
        for t, name in _COUNT_COLUMNS.items()
    ]
    child_stats = (
        union_with_label(
            {table: tables[table] for table in _COUNT_COLUMNS}, "table_name"
        )
        .groupBy("patient_id")
        .agg(
            *count_exprs, F.max("last_appointment_date").alias("last_appointment_date")
        )
    )
    overview = tables["patients"].join(child_stats, "patient_id", "left")
    columns = [*tables["patients"].columns, *child_stats.columns[1:]]
    return overview.fillna(0, list(_COUNT_COLUMNS.values())).select(*columns)


def run_patient_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Count every patient's details and devices in the normalized tables in `folder`."""
    return build_patient_overview(read_tables(spark, folder))


def run_device_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report every patient's details and devices from the normalized tables in `folder`."""
    return build_device_report(read_tables(spark, folder))


def run_full_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export all columns of the normalized tables in `folder`."""
    return build_full_export(read_tables(spark, folder))


def compute_model_usage(records: DataFrame, listings: DataFrame) -> DataFrame:
    """Count links and distinct patients for each tracker model in use, most used first.

    `user_count` counts links, so a patient is counted once per staging row and matching listing.
    """
    patient_models = records.withColumnRenamed("tracker", "model_name")
    counts = join_group_count(patient_models, listings, "model_name", "patient_id")
    usage = checkpoint(counts.toDF("model_name", "user_count", "distinct_patients"))
    return sort_rows(rank_rows(usage, "user_count", descending=True), ["place"])


def filter_short_battery_devices(
    listings: DataFrame, days: int = SHORT_BATTERY_DAYS
) -> DataFrame:
    """Return listings with a battery life under `days`, longest first."""
    devices = filter_below(
        listings.select("brand_name", "model_name", _BATTERY_LIFE_COLUMN),
        _BATTERY_LIFE_COLUMN,
        days,
    )
    return sort_rows(
        rank_rows(devices, _BATTERY_LIFE_COLUMN, descending=True), ["place"]
    )


def filter_short_battery_devices_as_text(
    listings: DataFrame, days: int = SHORT_BATTERY_DAYS
) -> DataFrame:
    """Return listings whose battery life is lexicographically below `days`, longest string first."""
    devices = listings.select("brand_name", "model_name", _BATTERY_LIFE_COLUMN)
    text_length = F.length(F.col(_BATTERY_LIFE_COLUMN).cast("string"))
    filtered_devices = filter_below_as_text(devices, _BATTERY_LIFE_COLUMN, str(days))
    return sort_rows(
        rank_rows(filtered_devices, text_length, descending=True), ["place"]
    )
