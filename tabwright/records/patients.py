"""Upsert updates into the current patient table, which has one row per patient id.

The update with the latest `sent_at` wins, with ties broken by the highest `update_id`. The merge is
idempotent and order-independent, so late, duplicate and replayed batches need no special handling.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.times import parse_us_date
from tabwright.operators.filters import drop_nulls
from tabwright.plans.concurrency import run_concurrently
from tabwright.plans.sizing import checkpoint_and_measure
from tabwright.plans.skew import broadcast_or_skew_join
from tabwright.plans.workspace import stage_as_parquet
from tabwright.records.schema import PATIENT_DETAILS, RECORD_SCHEMA, UPDATE_SCHEMA
from tabwright.records.staging import read_records, read_updates
from tabwright.sources.merged_table import MergeOnReadTable
from tabwright.sources.tables import scan_table, write_table

_STORED_SCHEMA = (
    "patient_id BIGINT, sent_at TIMESTAMP_NTZ, update_id BIGINT, name STRING,"
    " date_of_birth DATE, gender STRING, is_original BOOLEAN"
)


def extract_patient_versions(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the patient columns of each staging row, parsing the date of birth."""
    parsed = records.withColumn("date_of_birth", parse_us_date("date_of_birth"))
    return parsed.select("patient_id", *keep, *PATIENT_DETAILS)


def _deduplicate_patients(versions: DataFrame) -> DataFrame:
    """Return the latest version of each patient.

    Initial rows have a null `sent_at`, so any update supersedes them.
    """
    latest_version = F.max(F.struct("sent_at", "update_id", *PATIENT_DETAILS))
    return (
        versions.groupBy("patient_id")
        .agg(latest_version.alias("winner"), F.max("is_original").alias("is_original"))
        .select("patient_id", "winner.*", "is_original")
    )


class PatientTable:
    """A persisted patient table and its quarantined rows."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._patients = MergeOnReadTable(
            spark,
            f"{path}/patients",
            _STORED_SCHEMA,
            _deduplicate_patients,
            ["patient_id"],
        )
        self._anonymous = MergeOnReadTable(
            spark, f"{path}/set_aside/updates", UPDATE_SCHEMA, DataFrame.distinct
        )

    def start_from(self, records: DataFrame) -> None:
        """Initialize the table from patients with consistent staging rows, unless it exists.

        Rows with a null id, and all rows of an id with conflicting details, are quarantined.
        """
        if self._patients.exists():
            return
        min_details, max_details = (
            agg_fn(F.struct(*PATIENT_DETAILS)) for agg_fn in (F.min, F.max)
        )
        patients = stage_as_parquet(
            drop_nulls(extract_patient_versions(records), ["patient_id"])
            .groupBy("patient_id")
            .agg(
                min_details.alias("details"),
                (min_details == max_details).alias("agrees"),
            ),
            "patients",
        )
        conflicts = checkpoint_and_measure(
            patients.filter(~F.col("agrees")).select("patient_id", "agrees")
        )
        quarantined = broadcast_or_skew_join(
            records, conflicts, ["patient_id"], "left"
        ).filter(F.col("patient_id").isNull() | ~F.col("agrees"))
        write_table(quarantined.drop("agrees"), f"{self._path}/set_aside/records")
        self._patients.merge(
            patients.filter("agrees").select(
                "patient_id",
                F.lit(None).cast("timestamp_ntz").alias("sent_at"),
                F.lit(None).cast("bigint").alias("update_id"),
                "details.*",
                F.lit(True).alias("is_original"),
            )
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of updates, quarantining those with a null patient id."""
        has_id = F.col("patient_id").isNotNull()
        versions = extract_patient_versions(
            updates.filter(has_id), keep=["sent_at", "update_id"]
        )
        run_concurrently(
            updates.sparkSession,
            [
                lambda: self._patients.merge(
                    versions.withColumn("is_original", F.lit(False))
                ),
                lambda: self._anonymous.merge(updates.filter(~has_id)),
            ],
        )

    def read(self) -> DataFrame:
        """Return each patient's latest version. `action` is 'kept', 'updated' or 'inserted'."""
        action = (
            F.when(F.col("update_id").isNull(), "kept")
            .when(F.col("is_original"), "updated")
            .otherwise("inserted")
        )
        return self._patients.read().select(
            "patient_id",
            *PATIENT_DETAILS,
            action.alias("action"),
            F.col("update_id").alias("last_update_id"),
        )

    def set_aside_records(self) -> DataFrame:
        """Return the initial rows quarantined for a null id or conflicting details."""
        return scan_table(self._spark, f"{self._path}/set_aside/records", RECORD_SCHEMA)

    def set_aside_updates(self) -> DataFrame:
        """Return the distinct updates quarantined for a null patient id."""
        return self._anonymous.read()


def run_upsert(
    spark: SparkSession, records: str, updates: str, table: str
) -> DataFrame:
    """Upsert a batch into the patient table, first initializing it from `records` if needed."""
    patient_table = PatientTable(spark, table)
    patient_table.start_from(read_records(spark, records))
    patient_table.merge(read_updates(spark, updates))
    return patient_table.read()
