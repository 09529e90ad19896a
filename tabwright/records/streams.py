"""Streaming updates to patients and their device links, tolerating late and duplicate events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabwright.operators.filters import drop_nulls
from tabwright.operators.joins import bridge_join
from tabwright.plans.sizing import checkpoint_and_measure
from tabwright.plans.workspace import cached
from tabwright.records.patients import PatientTable
from tabwright.records.schema import UPDATE_SCHEMA
from tabwright.records.staging import read_listings, read_records
from tabwright.streaming.feeds import Feed, read_batches, write_batch
from tabwright.streaming.repeats import deduplicate_stream

_LINK_SCHEMA = "update_id BIGINT, patient_id BIGINT, model_name STRING, brand_name STRING, color STRING"


def start_upserts(
    spark: SparkSession, records: str, updates: Feed, table: str
) -> StreamingQuery:
    """Upsert streaming updates into the patient table, initializing it from `records` if new."""
    patients = PatientTable(spark, table)
    patients.start_from(read_records(spark, records))
    updates_df = updates.read(spark, UPDATE_SCHEMA)
    return updates.for_each_batch(
        updates_df, table, lambda batch_df, _: patients.merge(batch_df)
    )


def start_linking(
    spark: SparkSession, updates: Feed, catalog: str, bridge: str
) -> StreamingQuery:
    """Append each new update's device links to the bridge table, ignoring duplicate updates."""
    listings = checkpoint_and_measure(
        read_listings(spark, catalog).select("model_name", "brand_name", "color")
    )

    def append_links(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_batch(bridge_join(batch_df, listings, "model_name"), bridge, batch_id)

    trackers_df = drop_nulls(updates.read(spark, UPDATE_SCHEMA), ["tracker"]).select(
        "update_id", "patient_id", F.col("tracker").alias("model_name")
    )
    return updates.for_each_batch(
        deduplicate_stream(trackers_df), bridge, append_links, mode="update"
    )


def read_tracker_links(spark: SparkSession, bridge: str) -> DataFrame:
    """Read the links written by `start_linking`."""
    return read_batches(spark, bridge, _LINK_SCHEMA)
