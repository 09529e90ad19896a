"""Normalising, exporting and updating patients. The people here are made up for the tests."""

from datetime import date, datetime
from decimal import Decimal
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwright.records import (
    catalog,
    incremental,
    normalize,
    queries,
    reports,
    sql,
    streams,
)
from tabwright.records.patients import PatientTable
from tabwright.records.schema import (
    CATALOG_COLUMNS,
    RECORD_SCHEMA,
    TABLE_SCHEMAS,
    UPDATE_SCHEMA,
)
from tabwright.records.store import read_tables
from tabwright.sources.reports import read_report
from tabwright.sources.tables import load_table, scan_table, table_path, write_table
from tabwright.streaming.feeds import Feed
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    largest_partition_share,
    rows,
    query_duckdb,
    tables,
)

SMALL_SF_DIR = tables("sf0.001")
CATALOG_HEADER = ",".join(CATALOG_COLUMNS)


def test_detail_tables_have_consecutive_ids(spark, folder):
    details = queries.patient_details_load(spark, folder)
    assert_matches_sql(details.drop("id"), sql.PATIENT_DETAILS_WITHOUT_IDS, folder)
    for _, ids in details.toPandas().groupby("table_name")["id"]:
        assert sorted(ids) == list(range(1, len(ids) + 1))


def test_each_linked_listing_has_a_unique_id(spark, folder):
    links = queries.tracker_links(spark, folder)
    assert_matches_sql(
        links.drop("fitness_record_id"), sql.TRACKER_LINKS_WITHOUT_IDS, folder
    )
    ids = [
        row["fitness_record_id"]
        for row in links.drop("patient_id").distinct().collect()
    ]
    matched_sql = (
        "FROM fitness_staging SEMI JOIN medical_records ON tracker = model_name"
    )
    assert len(ids) == len(set(ids)) == len(query_duckdb(folder, matched_sql))
    assert 1 <= min(ids) and max(ids) <= len(
        query_duckdb(folder, "FROM fitness_staging")
    )


def test_export_is_sorted_by_name_and_each_id_identifies_one_record(spark, folder):
    export = queries.patient_full_export(spark, folder).checkpoint()
    columns_by_id = {
        "id": ["patient_id", "name", "date_of_birth", "gender"],
        "condition_id": ["patient_id", "medical_condition"],
        "medication_id": ["patient_id", "medications"],
        "allergy_id": ["patient_id", "allergies"],
        "appointment_id": ["patient_id", "last_appointment_date"],
        "tracker_id": ["patient_id", "fitness_record_id"],
        "fitness_record_id": list(CATALOG_COLUMNS.values()),
    }
    assert_matches_sql(
        export.drop(*columns_by_id), sql.PATIENT_EXPORT_WITHOUT_IDS, folder
    )
    export_pdf = export.toPandas()
    assert export_pdf["name_rank"].is_monotonic_increasing
    assert not export_pdf.duplicated(list(columns_by_id)).any()
    for key, columns in columns_by_id.items():
        assert export_pdf[[key, *columns]].drop_duplicates()[key].dropna().is_unique


@pytest.fixture
def staging_files(tmp_path):
    (tmp_path / "records.csv").write_text(
        "patient_id,name,date_of_birth,gender,medical_conditions,medications,allergies,"
        "last_appointment_date,tracker\n"
        "1,Ann,1/5/1980,F,flu,, ,2/30/2020,Band\n"
        "1,Ann,01/05/1980,F,flu,,,,\n"
        '2,,1/1/1990,Female,"",None,,,Ring\n'
        "2,bob,1/1/1990,M,,,,,\n"
        ",Zed,,M,cold,,,,Band\n"
    )
    (tmp_path / "catalog.csv").write_text(
        f'{CATALOG_HEADER}\n"A, ""B""",,Band,"",9.50,,,4.0,,7,\n,,Band, \u00e9 ,,,,,,,\n',
        encoding="utf-8",
    )
    return str(tmp_path / "records.csv"), str(tmp_path / "catalog.csv")


def test_normalization_is_idempotent_and_reports_constraint_violations(
    spark, staging_files, tmp_path
):
    folder = str(tmp_path / "tables")
    normalize.run_normalization(spark, *staging_files, folder)
    summary = normalize.run_normalization(spark, *staging_files, folder)
    assert_same_rows(
        summary.where("n_rows = n_ids AND n_rows = max_id").drop("n_ids", "max_id"),
        [
            ("patients", 4, 2),
            ("medical_conditions", 3, 1),
            ("medications", 1, 1),
            ("allergies", 1, 1),
            ("appointments", 1, 1),
            ("fitness_records", 2, None),
            ("trackers", 4, 1),
        ],
    )
    assert read_report(spark, folder) == {
        "repeated_patient_ids": 1,
        "unknown_patients": 0,
        "unknown_listings": 0,
        "unfit_record_values": 2,
        "unfit_listing_values": 0,
    }
    report = rows(reports.run_device_report(spark, folder))
    assert [row[0] for row in report] == ["Ann"] * 4 + ["Zed", "bob", None]
    assert {row[-1] for row in report} == {'A, "B" Band', None}


def test_catalog_load_continues_id_sequence_and_appends_nothing_on_failure(
    spark, staging_files, tmp_path
):
    catalog_path = str(tmp_path / "catalog")
    catalog.run_catalog_load(spark, staging_files[1], catalog_path)
    (tmp_path / "bad.csv").write_text(
        f"{CATALOG_HEADER}\n,,Ok,,,,,,,,\n,,Bad,,,,,100.0,,,\n"
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        catalog.run_catalog_load(spark, str(tmp_path / "bad.csv"), catalog_path)
    loaded = catalog.run_catalog_load(spark, staging_files[1], catalog_path)
    assert sorted(row["id"] for row in loaded.collect()) == [1, 2, 3, 4]
    assert_same_rows(
        loaded.select("brand_name", "color", "selling_price"),
        [('A, "B"', "", Decimal("9.50")), (None, " \u00e9 ", None)] * 2,
    )


def test_upsert_keeps_latest_update_regardless_of_merge_order(spark, tmp_path):
    def make_record(patient_id, name, date_of_birth="1/5/1980"):
        return patient_id, name, date_of_birth, "F", *[None] * 5

    def make_updates(*updates):
        update_rows = [
            (update_id, datetime(2025, 3, day), *row) for update_id, day, row in updates
        ]
        return frame(spark, UPDATE_SCHEMA, *update_rows)

    duplicates = [
        make_record(1, "Ann"),
        make_record(1, "Ann", "01/05/1980"),
        make_record(3, None),
        make_record(3, None),
    ]
    rejected = [make_record(2, "Bea"), make_record(2, None), make_record(None, "Cy")]
    table = PatientTable(spark, str(tmp_path))
    table.start_from(frame(spark, RECORD_SCHEMA, *duplicates, *rejected))
    same_day = (
        (5, 9, make_record(1, "Tied")),
        (6, 9, make_record(1, None, "")),
        (7, 9, make_record(2, "Bea")),
    )
    newer_batch = make_updates(*same_day)
    for batch in (
        newer_batch,
        make_updates((8, 1, make_record(1, "Stale"))),
        newer_batch,
    ):
        table.merge(batch)
    assert_same_rows(
        table.read(),
        [
            (1, None, None, "F", "updated", 6),
            (2, "Bea", date(1980, 1, 5), "F", "inserted", 7),
            (3, None, date(1980, 1, 5), "F", "kept", None),
        ],
    )
    assert_same_rows(table.set_aside_records(), rejected)


def test_link_trackers_spreads_duplicate_hot_key_rows_across_partitions(spark):
    records = (
        spark.range(2000).coalesce(1).selectExpr("1L AS patient_id", "'hot' AS tracker")
    )
    listings = spark.range(500).withColumn("model_name", F.lit("hot"))
    assert largest_partition_share(catalog.link_trackers(records, listings)) < 0.25


def test_parquet_staging_is_cast_to_declared_schemas(spark, tmp_path):
    casts = {
        "medical_records": ("patient_id", "int"),
        "fitness_staging": ("rating", "double"),
    }
    for name, (column, dtype) in casts.items():
        table = load_table(spark, SMALL_SF_DIR, name).withColumn(
            column, F.col(column).cast(dtype)
        )
        write_table(table, f"{tmp_path}/{name}")
    folder = f"{tmp_path}/tables"
    normalize.run_normalization(
        spark, *(f"{tmp_path}/{name}" for name in casts), folder
    )
    for name, schema in TABLE_SCHEMAS.items():
        assert scan_table(spark, f"{folder}/{name}").schema == StructType.fromDDL(
            schema
        )
    exported = rows(reports.run_full_export(spark, folder))
    assert len(exported) == len(rows(reports.run_device_report(spark, folder))) > 0


def test_linking_stream_reads_catalog_load_output(spark, tmp_path):
    catalog.run_catalog_load(
        spark, table_path(SMALL_SF_DIR, "fitness_staging"), f"{tmp_path}/catalog"
    )
    source = Feed(table_path(SMALL_SF_DIR, "medical_updates"))
    streams.start_linking(
        spark, source, f"{tmp_path}/catalog", f"{tmp_path}/out"
    ).awaitTermination()
    links = streams.read_tracker_links(spark, f"{tmp_path}/out")
    assert_matches_sql(links, sql.TRACKER_LINKS_STREAM, SMALL_SF_DIR)


def test_incremental_load_matches_reference_sql(spark, folder):
    overview = queries.records_incremental_load(spark, folder).checkpoint()
    assert_matches_sql(overview.drop("id"), sql.INCREMENTAL_LOAD_WITHOUT_IDS, folder)
    assert overview.toPandas()["id"].is_unique


def test_incremental_load_handles_overlapping_late_and_interrupted_batches(
    spark, tmp_path, monkeypatch
):
    folder = str(tmp_path)
    updates = load_table(spark, SMALL_SF_DIR, "medical_updates")
    staging = [
        load_table(spark, SMALL_SF_DIR, name)
        for name in ("medical_records", "fitness_staging")
    ]
    before = {
        name: rows(df)
        for name, df in normalize.normalize_tables(*staging, folder).items()
    }
    counts = [incremental.load_update_batch(updates.where("update_id > 40"), folder)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "write_report", Mock(side_effect=InterruptedError))
        incremental.load_update_batch(updates.where("update_id < 9"), folder)
    counts.append(incremental.load_update_batch(updates, folder))

    overview = reports.run_patient_overview(spark, folder)
    assert_matches_sql(
        overview.drop("id"), sql.INCREMENTAL_LOAD_WITHOUT_IDS, SMALL_SF_DIR
    )
    assert sum(sum(count.values()) for count in counts) == updates.distinct().count()
    reasons = [
        row.reason for row in incremental.read_rejected_updates(spark, folder).collect()
    ]
    assert len(reasons) == sum(count["rejected"] for count in counts) and all(reasons)
    after = {name: rows(table) for name, table in read_tables(spark, folder).items()}
    for name in after.keys() - {"patients"}:
        assert set(before[name]) <= set(after[name])
        assert sorted(row[0] for row in after[name]) == list(
            range(1, len(after[name]) + 1)
        )
    old_keys = {row[:2] for row in before["patients"]}
    new_keys = sorted(row[:2] for row in after["patients"] if row[:2] not in old_keys)
    assert [id_ for id_, _ in new_keys] == [
        len(old_keys) + 1 + n for n in range(len(new_keys))
    ]
    assert not {patient_id for _, patient_id in new_keys} & {
        patient_id for _, patient_id in old_keys
    }

    normalize.normalize_tables(*staging, folder)
    assert_same_rows(read_tables(spark, folder)["patients"], before["patients"])
