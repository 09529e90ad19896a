"""Queries on the `medical_records`, `medical_updates` and `fitness_staging` tables in `sf_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.ordering import add_surrogate_key
from tabwright.operators.reshape import union_with_label
from tabwright.plans.concurrency import write_together
from tabwright.plans.workspace import new_work_dir
from tabwright.records import (
    audits,
    catalog,
    incremental,
    normalize,
    patients,
    reports,
    streams,
)
from tabwright.sources.tables import load_table, table_path, write_table
from tabwright.streaming.feeds import Feed

RECORDS = "medical_records"
UPDATES = "medical_updates"
LISTINGS = "fitness_staging"


def _build_normalized_tables(spark: SparkSession, sf_dir: str) -> normalize.Tables:
    records = load_table(spark, sf_dir, RECORDS)
    listings = load_table(spark, sf_dir, LISTINGS)
    return normalize.normalize_tables(records, listings, new_work_dir(spark, "records"))


def records_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and audit the seven tables, and return their row, patient and id counts."""
    records_path = table_path(sf_dir, RECORDS)
    listings_path = table_path(sf_dir, LISTINGS)
    return normalize.run_normalization(
        spark, records_path, listings_path, new_work_dir(spark, "records")
    )


def records_incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all updates incrementally and return each patient's row count per child table."""
    folder = new_work_dir(spark, "records")
    records = load_table(spark, sf_dir, RECORDS)
    listings = load_table(spark, sf_dir, LISTINGS)
    normalize.normalize_tables(records, listings, folder)
    incremental.run_incremental_load(spark, table_path(sf_dir, UPDATES), folder)
    return reports.run_patient_overview(spark, folder)


def patients_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the patient table, with gapless ids in key order."""
    patient_table = normalize.build_patient_table(load_table(spark, sf_dir, RECORDS))
    return write_table(patient_table, f"{new_work_dir(spark, 'records')}/patients")


def patient_details_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the four detail tables and return their union."""
    detail_tables = normalize.build_child_tables(load_table(spark, sf_dir, RECORDS))
    stored_tables = write_together(spark, detail_tables, new_work_dir(spark, "records"))
    return union_with_label(stored_tables, "table_name").select(
        "table_name",
        "id",
        "patient_id",
        F.coalesce("medical_condition", "medications", "allergies").alias("detail"),
        F.col("last_appointment_date").alias("appointment_date"),
    )


def tracker_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bridge table linking patients to every listing of their tracker model."""
    listings = add_surrogate_key(load_table(spark, sf_dir, LISTINGS))
    detail_columns = ["brand_name", "color", "selling_price"]
    return catalog.link_trackers(
        load_table(spark, sf_dir, RECORDS), listings, detail_columns
    )


def patient_device_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return conditions, medications, allergies, appointments and devices, sorted by patient name."""
    return reports.build_device_report(_build_normalized_tables(spark, sf_dir))


def patient_full_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all columns of the seven tables per patient, sorted case-insensitively by name."""
    return reports.build_full_export(_build_normalized_tables(spark, sf_dir))


def tracker_model_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return usage counts per tracker model, most used first."""
    records = load_table(spark, sf_dir, RECORDS)
    listings = load_table(spark, sf_dir, LISTINGS)
    return reports.compute_model_usage(records, listings)


def devices_short_battery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return devices with a battery life under five days, longest first."""
    return reports.filter_short_battery_devices(load_table(spark, sf_dir, LISTINGS))


def devices_short_battery_as_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return devices whose battery life is lexicographically below '5', which includes '45'."""
    return reports.filter_short_battery_devices_as_text(
        load_table(spark, sf_dir, LISTINGS)
    )


def patients_unique_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return patient ids that would violate the patient table's unique constraint."""
    return audits.find_conflicting_patients(load_table(spark, sf_dir, RECORDS))


def records_limit_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return staging values that would violate the column types of the normalized tables."""
    return audits.find_invalid_values(load_table(spark, sf_dir, RECORDS))


def records_reference_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report updates for unknown patients, and trackers missing from the catalog."""
    tables = (load_table(spark, sf_dir, name) for name in (RECORDS, UPDATES, LISTINGS))
    return audits.find_dangling_references(*tables)


def patients_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all updates and return the patient table, with the action taken for each patient."""
    records_path = table_path(sf_dir, RECORDS)
    updates_path = table_path(sf_dir, UPDATES)
    return patients.run_upsert(
        spark, records_path, updates_path, new_work_dir(spark, "patients")
    )


def patients_upsert_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all updates through a streaming query and return the patient table."""
    source = Feed(table_path(sf_dir, UPDATES))
    patients_path = new_work_dir(spark, "patients")
    streams.start_upserts(
        spark, table_path(sf_dir, RECORDS), source, patients_path
    ).awaitTermination()
    return patients.PatientTable(spark, patients_path).read().drop("action")


def tracker_links_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process all updates through a streaming query and return their tracker links."""
    source = Feed(table_path(sf_dir, UPDATES))
    links_path = new_work_dir(spark, "tracker-links")
    streams.start_linking(
        spark, source, table_path(sf_dir, LISTINGS), links_path
    ).awaitTermination()
    return streams.read_tracker_links(spark, links_path)
