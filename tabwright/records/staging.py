"""Read staging tables from Parquet or CSV with a header, casting them to their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.columns import cast_columns, rename_columns
from tabwright.records import schema
from tabwright.sources.inputs import read_input


def read_records(spark: SparkSession, source: str, reused: bool = False) -> DataFrame:
    """Read the wide patient staging records."""
    records = read_input(spark, source, schema.RECORD_SCHEMA, reused=reused)
    return cast_columns(records, schema.RECORD_SCHEMA)


def read_updates(spark: SparkSession, source: str) -> DataFrame:
    """Read a batch of patient updates."""
    return cast_columns(
        read_input(spark, source, schema.UPDATE_SCHEMA), schema.UPDATE_SCHEMA
    )


def read_listings(spark: SparkSession, source: str) -> DataFrame:
    """Read listings from a catalog source file or a stored catalog table, dropping any ids."""
    listings = read_input(spark, source, schema.CATALOG_FILE_SCHEMA)
    return cast_columns(
        rename_columns(listings, schema.CATALOG_COLUMNS), schema.LISTING_SCHEMA
    )
