"""Incrementally load update batches into the normalized tables, one load at a time.

Updates are deduplicated by id, and each patient's latest update wins regardless of arrival order.
Replaying, splitting or reordering batches therefore affects only the new surrogate ids.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.columns import cast_columns
from tabwright.operators.constraints import type_limit_violations
from tabwright.operators.ordering import add_surrogate_key
from tabwright.plans.concurrency import run_concurrently, write_together
from tabwright.plans.sizing import ObservedMetrics
from tabwright.plans.workspace import stage_as_parquet
from tabwright.records import store
from tabwright.records.normalize import build_child_tables
from tabwright.records.patients import extract_patient_versions
from tabwright.records.schema import RECORD_LIMITS, UPDATE_SCHEMA
from tabwright.records.staging import read_updates
from tabwright.sources.reports import write_report
from tabwright.sources.tables import write_table

# The ledger records every processed update, with its rejection reason if it has one.
_LEDGER_SCHEMA = f"{UPDATE_SCHEMA}, reason STRING"


def _read_update_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return store.read_loaded_rows(
        spark, store.list_completed_loads(spark, folder), "updates", _LEDGER_SCHEMA
    )


def read_rejected_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rejected update once, with its rejection `reason`."""
    return _read_update_ledger(spark, folder).filter("reason IS NOT NULL")


def _add_rejection_reason(updates: DataFrame) -> DataFrame:
    missing_key_errors = (
        F.when(F.isnull(key), f"{key}: missing") for key in ("update_id", "patient_id")
    )
    reason = F.concat_ws(
        ", ",
        *missing_key_errors,
        F.nullif(type_limit_violations(RECORD_LIMITS), F.lit("")),
    )
    return updates.withColumn("reason", F.nullif(reason, F.lit("")))


def _build_patient_rows(
    accepted: DataFrame, existing_patients: DataFrame, last_id: int
) -> DataFrame:
    """Return each patient's latest version, reusing their lowest id or assigning a new one."""
    latest = store.get_latest_versions(
        extract_patient_versions(accepted, keep=["sent_at", "update_id"])
    )
    existing_by_patient = existing_patients.join(
        accepted, "patient_id", "semi"
    ).groupBy("patient_id")
    rows = stage_as_parquet(
        latest.join(
            existing_by_patient.agg(F.min("id").alias("id")), "patient_id", "left"
        ),
        "patients",
    )
    new_patients = add_surrogate_key(
        rows.filter("id IS NULL").drop("id"), start=last_id + 1
    )
    return cast_columns(
        rows.filter("id IS NOT NULL").unionByName(new_patients), store.VERSION_SCHEMA
    )


def load_update_batch(updates: DataFrame, folder: str) -> dict:
    """Load updates into the tables written by `normalize_tables`; count new updates by outcome.

    An update is rejected entirely if it is missing an id or any value violates its column type.
    An accepted update appends child rows and tracker links just as a staging row does, and may
    supersede the patient's existing rows.
    """
    spark = updates.sparkSession
    tables = store.read_tables(spark, folder)
    load_path = store.get_next_load_path(spark, folder)
    processed_ids = _read_update_ledger(spark, folder).select("update_id")
    new_updates = (
        cast_columns(updates, UPDATE_SCHEMA)
        .distinct()
        .join(processed_ids, "update_id", "anti")
    )
    metrics = {
        "accepted": F.count_if(F.isnull("reason")),
        "rejected": F.count("reason"),
    }
    observed = ObservedMetrics(_add_rejection_reason(new_updates), **metrics)
    write_ledger = partial(write_table, observed.frame, f"{load_path}/updates")
    ledger, last_ids = run_concurrently(
        spark, [write_ledger, partial(store.last_ids, tables, folder)]
    )
    accepted = ledger.filter("reason IS NULL")

    def write_patients() -> None:
        patient_rows = _build_patient_rows(
            accepted, tables["patients"], last_ids.get("patients", 0)
        )
        write_table(patient_rows, f"{load_path}/patients")

    def write_child_tables() -> None:
        write_together(
            spark,
            build_child_tables(accepted, tables["fitness_records"], last_ids),
            load_path,
        )

    run_concurrently(spark, [write_patients, write_child_tables])
    return write_report(spark, load_path, observed.figures())


def run_incremental_load(spark: SparkSession, updates: str, folder: str) -> dict:
    """Load a batch into the normalized tables. Rerunning or resuming a load is idempotent."""
    return load_update_batch(read_updates(spark, updates), folder)
