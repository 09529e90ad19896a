"""Storage for the seven normalized patient tables and their subsequent incremental loads.

Each load writes its new rows for every table to a numbered folder, and is committed once its report
exists. Loads are therefore atomic across tables, and existing rows are never rewritten.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.reshape import union_with_label
from tabwright.plans.sizing import create_local_df
from tabwright.records.schema import PATIENT_DETAILS, TABLE_SCHEMAS
from tabwright.sources.files import exists, glob_paths, read_json, write_json
from tabwright.sources.reports import REPORT_FILE
from tabwright.sources.tables import scan_table

Tables = Mapping[str, DataFrame]

# A load's patient rows include `sent_at` and `update_id` to resolve the latest version across loads.
VERSION_SCHEMA = f"{TABLE_SCHEMAS['patients']}, sent_at TIMESTAMP_NTZ, update_id BIGINT"

_GENERATION_FILE = "_generation.json"


def start_generation(spark: SparkSession, folder: str) -> None:
    """Invalidate all earlier loads, because their base tables are being replaced."""
    write_json(spark, f"{folder}/{_GENERATION_FILE}", uuid.uuid4().hex)


def _get_loads_folder(spark: SparkSession, folder: str) -> str:
    marker_path = f"{folder}/{_GENERATION_FILE}"
    return f"{folder}/loads/{read_json(spark, marker_path) if exists(spark, marker_path) else 'first'}"


def list_completed_loads(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the current generation's completed loads, oldest first."""
    report_paths = glob_paths(
        spark, f"{_get_loads_folder(spark, folder)}/*/{REPORT_FILE}"
    )
    return [path.removesuffix(f"/{REPORT_FILE}") for path in report_paths]


def get_next_load_path(spark: SparkSession, folder: str) -> str:
    """Return the path for the next load, reusing that of an interrupted load if there is one."""
    return f"{_get_loads_folder(spark, folder)}/{len(list_completed_loads(spark, folder)) + 1:08d}"


def read_loaded_rows(
    spark: SparkSession, load_paths: Sequence[str], table_name: str, schema: str
) -> DataFrame:
    """Read the rows that the given loads added to a table."""
    if not load_paths:
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(
        *(f"{path}/{table_name}" for path in load_paths)
    )


def get_latest_versions(versions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each patient's latest version by `sent_at`, breaking ties by highest `update_id`."""
    latest_version = F.max(
        F.struct("sent_at", "update_id", *PATIENT_DETAILS, *keep)
    ).alias("winner")
    return (
        versions.groupBy("patient_id")
        .agg(latest_version)
        .select("patient_id", "winner.*")
    )


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """Read the seven tables as of the last completed load."""
    tables = {
        name: scan_table(spark, f"{folder}/{name}", schema)
        for name, schema in TABLE_SCHEMAS.items()
    }
    if load_paths := list_completed_loads(spark, folder):
        for name in tables.keys() - {"patients", "fitness_records"}:
            tables[name] = tables[name].union(
                read_loaded_rows(spark, load_paths, name, TABLE_SCHEMAS[name])
            )
        versions = read_loaded_rows(spark, load_paths, "patients", VERSION_SCHEMA)
        unchanged = tables["patients"].join(versions, "patient_id", "anti")
        updated = get_latest_versions(versions, keep=["id"]).select(
            *tables["patients"].columns
        )
        tables["patients"] = updated.unionByName(unchanged)
    return tables


def last_ids(tables: Tables, folder: str) -> dict[str, int]:
    """Return the highest id ever assigned in each table, including superseded patient rows."""
    base_patient_ids = scan_table(
        tables["patients"].sparkSession, f"{folder}/patients", "id BIGINT"
    )
    id_sources = {
        **tables,
        "patients": tables["patients"].select("id").union(base_patient_ids),
    }
    return dict(
        union_with_label(id_sources, "table_name")
        .groupBy("table_name")
        .agg(F.max("id"))
        .collect()
    )
