"""Load device catalog batches and link patients to catalog listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.joins import bridge_join
from tabwright.operators.ordering import add_surrogate_key
from tabwright.records.schema import TABLE_SCHEMAS
from tabwright.records.staging import read_listings
from tabwright.sources.files import exists
from tabwright.sources.tables import insert_select, scan_table


def run_catalog_load(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Append a batch to the catalog table, continuing its id sequence, and return the full table.

    The batch is read in full before the table is modified, so nothing is appended if any value
    is invalid.
    """
    schema = TABLE_SCHEMAS["fitness_records"]
    max_id = None
    if exists(spark, table):
        (max_id,) = scan_table(spark, table, schema).agg(F.max("id")).first()
    listings_with_ids = add_surrogate_key(
        read_listings(spark, source), start=(max_id or 0) + 1
    )
    insert_select(listings_with_ids, table, schema)
    return scan_table(spark, table, schema)


def link_trackers(
    records: DataFrame, fitness_records: DataFrame, detail_columns: Sequence[str] = ()
) -> DataFrame:
    """Join each record to every catalog listing of its tracker model.

    The result has `patient_id`, `fitness_record_id`, `model_name` and the listing's
    `detail_columns`. `fitness_records` must already have surrogate ids.
    """
    patient_models = records.select("patient_id", F.col("tracker").alias("model_name"))
    listings = fitness_records.select(
        F.col("id").alias("fitness_record_id"), "model_name", *detail_columns
    )
    return bridge_join(patient_models, listings, "model_name").select(
        "patient_id", *listings.columns
    )
