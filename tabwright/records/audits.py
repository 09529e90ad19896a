"""Audits of the uniqueness, foreign key and type constraints on the patient tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.operators.constraints import (
    check_foreign_key,
    check_type_limits,
    check_unique,
)
from tabwright.operators.filters import drop_nulls, filter_non_blank
from tabwright.operators.reshape import union_with_label
from tabwright.plans.concurrency import run_concurrently
from tabwright.plans.sizing import ObservedMetrics
from tabwright.records.patients import extract_patient_versions
from tabwright.records.schema import DETAIL_TABLES, LISTING_LIMITS, RECORD_LIMITS
from tabwright.sources.tables import write_table


def find_conflicting_patients(records: DataFrame) -> DataFrame:
    """Return patient ids with conflicting details, with their distinct version and row counts."""
    versions = extract_patient_versions(drop_nulls(records, ["patient_id"]))
    return (
        versions.groupBy(*versions.columns)
        .count()
        .groupBy("patient_id")
        .agg(F.count("*").alias("n_versions"), F.sum("count").alias("n_rows"))
        .filter(F.col("n_versions") > 1)
    )


def find_invalid_values(records: DataFrame) -> DataFrame:
    """Return staging values that exceed their column's length limit or are unparseable dates."""
    return check_type_limits(records, RECORD_LIMITS, keep=["patient_id"])


def find_dangling_references(
    records: DataFrame, updates: DataFrame, listings: DataFrame
) -> DataFrame:
    """Report updates for patients not yet loaded, and trackers missing from the catalog."""
    patient_violations = check_foreign_key(
        union_with_label({"update_patient": updates}, "check_name"),
        records,
        {"patient_id": "patient_id"},
        by=["check_name"],
    )
    tracker_refs = union_with_label(
        {"record_tracker": records, "update_tracker": updates}, "check_name"
    )
    tracker_violations = check_foreign_key(
        filter_non_blank(tracker_refs, "tracker"),
        listings,
        {"tracker": "model_name"},
        by=["check_name"],
    )
    violations = patient_violations.unionByName(
        tracker_violations, allowMissingColumns=True
    )
    return violations.select("check_name", "patient_id", "tracker", "n_rows")


def audit_tables(
    tables: Mapping[str, DataFrame], records: DataFrame, folder: str
) -> dict[str, int]:
    """Write the normalized tables' constraint violations and return each audit's row count."""
    child_rows = union_with_label(
        {name: tables[name] for name in [*DETAIL_TABLES, "trackers"]}, "table_name"
    )
    patients = tables["patients"]
    listings = tables["fitness_records"]
    audits = {
        "repeated_patient_ids": check_unique(patients, ["patient_id"]),
        "unknown_patients": check_foreign_key(
            child_rows, patients, {"patient_id": "patient_id"}, by=["table_name"]
        ),
        "unknown_listings": check_foreign_key(
            tables["trackers"], listings, {"fitness_record_id": "id"}
        ),
        "unfit_record_values": find_invalid_values(records),
        "unfit_listing_values": check_type_limits(
            listings, LISTING_LIMITS, keep=["id"]
        ),
    }

    def write_audit(name: str) -> int:
        observed = ObservedMetrics(audits[name], rows=F.count("*"))
        write_table(observed.frame, f"{folder}/{name}")
        return observed.figures()["rows"]

    counts = run_concurrently(
        records.sparkSession, [partial(write_audit, name) for name in audits]
    )
    return dict(zip(audits, counts))
