"""Tests that each stream matches its batch equivalent across micro-batches, restarts and replay."""

import os
import time

import numpy as np
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from tabwright.errors import MissingInputError
from tabwright.flights import scoring
from tabwright.flights import sql as flight_sql
from tabwright.flights import streams as flight_streams
from tabwright.readmissions import dashboard
from tabwright.readmissions.sql import READMISSION_DASHBOARD
from tabwright.records import sql as record_sql
from tabwright.records.patients import PatientTable
from tabwright.records.streams import read_tracker_links, start_linking, start_upserts
from tabwright.sources.tables import load_table, scan_table, table_path
from tabwright.streaming.feeds import STATE_DEFAULTS, Feed
from tests.support import assert_matches_sql, tables

A_YEAR_AGO = time.time() - 365 * 86_400


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(odd_folder, tmp_path):
    """Return a function that streams a table as three files of shuffled rows.

    Two files are processed before a simulated crash. The third arrives before the restart, with a
    year-old modification time.
    """

    def run(table_name, start_query):
        input_dir = tmp_path / "arrivals"
        input_dir.mkdir()
        table = pq.read_table(table_path(odd_folder, table_name))
        permutation = np.random.default_rng(0).permutation(len(table))
        parts = [table.take(indices) for indices in np.array_split(permutation, 3)]
        source = Feed(str(input_dir), files_per_batch=1)
        pq.write_table(parts[0], input_dir / "0.parquet")
        pq.write_table(parts[1], input_dir / "1.parquet")
        start_query(source).awaitTermination()
        # Delete the second batch's commit log entry so Spark treats it as interrupted and replays it.
        for commit_file in ("1", ".1.crc"):
            (tmp_path / "output" / "_checkpoint" / "commits" / commit_file).unlink(
                missing_ok=True
            )
        pq.write_table(parts[2], input_dir / "2.parquet")
        os.utime(input_dir / "2.parquet", (A_YEAR_AGO, A_YEAR_AGO))
        restarted_query = start_query(source)
        restarted_query.awaitTermination()
        assert [progress["batchId"] for progress in restarted_query.recentProgress] == [
            1,
            2,
        ]

    return run


def test_cleaning(spark, odd_folder, deliver, output):
    deliver(
        "flights", lambda source: flight_streams.start_cleaning(spark, source, output)
    )
    cleaned = flight_streams.read_cleaned_output(spark, output)
    assert_matches_sql(cleaned, flight_sql.FLIGHTS_CLEAN, odd_folder)
    assert all(spark.conf.get(key, None) is None for key in STATE_DEFAULTS)


def test_cleaning_accepts_csv_input(spark, tmp_path, output):
    (tmp_path / "arrivals").mkdir()
    flights = pq.read_table(table_path(tables("sf0.001"), "flights"))
    flights = flights.rename_columns([name.upper() for name in flights.column_names])
    pyarrow.csv.write_csv(flights, tmp_path / "arrivals" / "report.csv")
    source = Feed(str(tmp_path / "arrivals"), file_format="csv")
    flight_streams.start_cleaning(spark, source, output).awaitTermination()
    cleaned = flight_streams.read_cleaned_output(spark, output)
    assert_matches_sql(cleaned, flight_sql.FLIGHTS_CLEAN, tables("sf0.001"))


def test_slot_means(spark, odd_folder, deliver, output):
    deliver(
        "flights", lambda source: flight_streams.start_slot_means(spark, source, output)
    )
    means = flight_streams.read_slot_means(spark, output)
    assert_matches_sql(means, flight_sql.DELAY_SLOTS_STREAM, odd_folder)


def test_scoring(spark, odd_folder, deliver, output):
    model_tables = (
        load_table(spark, odd_folder, name)
        for name in ("served_airports", "served_weights")
    )
    model = scoring.build_served_model(*model_tables)
    deliver(
        "delay_requests",
        lambda source: flight_streams.score_stream(spark, source, model, output),
    )
    assert_matches_sql(scan_table(spark, output), flight_sql.REQUESTS_SCORE, odd_folder)


def test_scoring_fails_to_start_when_model_is_missing(spark, tmp_path, output):
    with pytest.raises(MissingInputError):
        flight_streams.start_scoring(
            spark, Feed(str(tmp_path)), str(tmp_path / "model"), output
        )
    assert not spark.streams.active


def test_dashboard(spark, odd_folder, deliver, output):
    deliver(
        "readmissions", lambda source: dashboard.start_dashboard(spark, source, output)
    )
    assert_matches_sql(
        dashboard.read_current_views(spark, output), READMISSION_DASHBOARD, odd_folder
    )


def test_upserts(spark, odd_folder, deliver, output):
    records_path = table_path(odd_folder, "medical_records")
    deliver(
        "medical_updates",
        lambda source: start_upserts(spark, records_path, source, output),
    )
    table = PatientTable(spark, output)
    assert_matches_sql(table.read(), record_sql.PATIENTS_UPSERT, odd_folder)
    null_id_sql = "SELECT DISTINCT * FROM medical_updates WHERE patient_id IS NULL"
    assert_matches_sql(table.set_aside_updates(), null_id_sql, odd_folder)


def test_tracker_links(spark, odd_folder, deliver, output):
    catalog_path = table_path(odd_folder, "fitness_staging")
    deliver(
        "medical_updates",
        lambda source: start_linking(spark, source, catalog_path, output),
    )
    links = read_tracker_links(spark, output)
    assert_matches_sql(links, record_sql.TRACKER_LINKS_STREAM, odd_folder)
