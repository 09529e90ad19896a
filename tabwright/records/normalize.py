"""Normalize wide staging rows into seven related tables with gapless surrogate ids.

Rows that violate a constraint are kept and reported, whereas a database would reject the load.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.text import is_non_empty
from tabwright.functions.times import parse_us_date
from tabwright.operators.columns import cast_columns
from tabwright.operators.filters import distinct_rows, drop_nulls
from tabwright.operators.ordering import (
    reserve_ids,
    add_running_offset,
    add_surrogate_key,
)
from tabwright.operators.reshape import (
    explode_structs,
    melt,
    make_struct,
    union_with_label,
)
from tabwright.plans.concurrency import run_concurrently, write_together
from tabwright.plans.sizing import create_local_df, checkpoint_and_measure
from tabwright.plans.skew import broadcast_or_skew_join, broadcast_or_skew_join_many
from tabwright.records.audits import audit_tables
from tabwright.records.patients import extract_patient_versions
from tabwright.records.schema import (
    DETAIL_TABLES,
    LISTING_SCHEMA,
    RECORD_LIMITS,
    RECORD_SCHEMA,
    TABLE_SCHEMAS,
)
from tabwright.records.staging import read_listings, read_records
from tabwright.records.store import Tables, start_generation
from tabwright.sources.reports import write_report
from tabwright.sources.tables import write_table


def build_patient_table(records: DataFrame) -> DataFrame:
    """Return one row per distinct patient version, with deterministic ids assigned in key order."""
    patients = distinct_rows(extract_patient_versions(records))
    return add_surrogate_key(patients, order_by=patients.columns)


def build_child_tables(
    records: DataFrame,
    fitness_records: DataFrame | None = None,
    last_ids: Mapping[str, int] | None = None,
) -> Tables:
    """Build the four `DETAIL_TABLES` and, given `fitness_records`, the `trackers` bridge table.

    A detail table has one row per staging row with a non-blank value in its source column. The
    bridge table has one row per staging row and listing of its tracker model. Ids continue from
    `last_ids` and are assigned for all tables in a single scan: each staging row reserves one id
    per matching listing, and each link's id is the first reserved id plus its listing's rank.
    """
    one = F.lit(1).cast("bigint")
    entries = [
        make_struct(
            table_name=name,
            entry=F.col(source_col),
            size=F.when(is_non_empty(source_col), one),
        )
        for name, (source_col, _) in DETAIL_TABLES.items()
    ]
    if fitness_records is not None:
        listings = drop_nulls(fitness_records.select("model_name", "id"))
        listings = listings.toDF("entry", "fitness_record_id")
        ranked_listings = add_running_offset(
            listings, ["fitness_record_id"], "rank", by=["entry"], start=0
        )
        listing_counts = checkpoint_and_measure(
            ranked_listings.frame.groupBy("entry").count().toDF("tracker", "links")
        )
        records = broadcast_or_skew_join(records, listing_counts, ["tracker"], "left")
        entries.append(
            make_struct(
                table_name="trackers", entry=F.col("tracker"), size=F.col("links")
            )
        )

    start_ids = {name: (last_ids or {}).get(name, 0) + 1 for name in TABLE_SCHEMAS}
    non_empty_entries = records.select("patient_id", explode_structs(entries)).filter(
        "size > 0"
    )
    entries_with_ids = reserve_ids(non_empty_entries, "table_name", "size", start_ids)
    tables = {}
    for name, (source_col, target_col) in DETAIL_TABLES.items():
        value = (
            parse_us_date("entry")
            if RECORD_LIMITS[source_col] == "DATE"
            else F.col("entry")
        )
        table_entries = entries_with_ids.filter(F.col("table_name") == name)
        tables[name] = table_entries.select(
            F.col("first_id").alias("id"), "patient_id", value.alias(target_col)
        )
    if fitness_records is not None:
        links = broadcast_or_skew_join_many(
            entries_with_ids.filter("table_name = 'trackers'"),
            ranked_listings,
            ["entry"],
        )
        tables["trackers"] = links.withColumn("id", F.col("first_id") + F.col("rank"))
    return {name: cast_columns(df, TABLE_SCHEMAS[name]) for name, df in tables.items()}


def normalize_tables(records: DataFrame, listings: DataFrame, folder: str) -> Tables:
    """Write all seven tables with their declared schemas, parents first, and return them as stored.

    Any earlier incremental loads in this folder are invalidated.
    """
    spark, records = records.sparkSession, cast_columns(records, RECORD_SCHEMA)
    start_generation(spark, folder)

    def write_listings_and_build_children() -> tuple[DataFrame, Tables]:
        listings_with_ids = add_surrogate_key(cast_columns(listings, LISTING_SCHEMA))
        stored_listings = write_table(listings_with_ids, f"{folder}/fitness_records")
        return stored_listings, build_child_tables(records, stored_listings)

    patients, (fitness_records, child_tables) = run_concurrently(
        spark,
        [
            lambda: write_table(build_patient_table(records), f"{folder}/patients"),
            write_listings_and_build_children,
        ],
    )
    parent_tables = {"patients": patients, "fitness_records": fitness_records}
    return parent_tables | write_together(spark, child_tables, folder)


def summarize_tables(tables: Tables) -> DataFrame:
    """Return each table's row count, distinct patient count, distinct id count and maximum id.

    Distinct values are counted as the set bits of 64-bit bitmaps. This is exact, and reduces dense
    ids by a factor of 64 before the shuffle.
    """
    spark = next(iter(tables.values())).sparkSession
    table_metadata = create_local_df(
        spark,
        [(name, "patient_id" in table.columns) for name, table in tables.items()],
        "table_name STRING, has_patients BOOLEAN",
    )
    is_id = F.col("column_name") == "id"
    distinct_count = F.bit_count("word")
    counts = (
        melt(
            union_with_label(tables, "table_name"),
            ["id", "patient_id"],
            "bigint",
            keep=["table_name"],
        )
        .groupBy("table_name", "column_name", F.shiftright("value", 6))
        .agg(
            F.bit_or(F.expr("shiftleft(1L, int(value & 63))")).alias("word"),
            F.count("*").alias("rows"),
            F.max("value").alias("highest"),
        )
        .groupBy("table_name")
        .agg(
            F.sum(F.when(is_id, F.col("rows"))).alias("n_rows"),
            F.sum(F.when(~is_id, distinct_count)).alias("n_patients"),
            F.sum(F.when(is_id, distinct_count)).alias("n_ids"),
            F.max(F.when(is_id, F.col("highest"))).alias("max_id"),
        )
    )
    return (
        table_metadata.join(counts, "table_name", "left")
        .fillna(0)
        .withColumn("n_patients", F.when(F.col("has_patients"), F.col("n_patients")))
        .drop("has_patients")
    )


def run_normalization(
    spark: SparkSession, records: str, catalog: str, folder: str
) -> DataFrame:
    """Normalize both staging files, audit the result and return a summary of each table.

    Violations are written under `audits` and counted in the folder's report. Every table is
    overwritten, so an interrupted run can safely be restarted.
    """
    staging_records = read_records(spark, records, reused=True)
    tables = normalize_tables(staging_records, read_listings(spark, catalog), folder)
    write_report(
        spark, folder, audit_tables(tables, staging_records, f"{folder}/audits")
    )
    return summarize_tables(tables)
