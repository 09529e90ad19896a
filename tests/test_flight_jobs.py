"""Import, cleaning, uploads and the whole workflow. The reports here are made up for the tests."""

import json

import pytest

from tabwright.errors import DataError, MissingInputError
from tabwright.flights import cleaning, ingest, queries, slots, uploads, workflow
from tabwright.flights.schema import FLIGHT_SCHEMA, REPORT_COLUMNS
from tabwright.sources.tables import table_path
from tests.support import assert_same_rows, frame, physical_plan, rows, tables

HEADER = ",".join(REPORT_COLUMNS)


def make_flight_row(
    month=1, day=5, origin="LAX", dest="SFO", departs=830, delay=4, year=2025
):
    return year, month, day, 1, origin, dest, departs, 834, delay, 1000, 1004, 4


def write_report_file(path, flights):
    lines = [
        ",".join("" if value is None else str(value) for value in row)
        for row in flights
    ]
    path.write_text("\n".join([HEADER, *lines]))
    return str(path)


@pytest.mark.parametrize("mark", ["", "\ufeff"])
def test_import_reads_csv_and_reports_rows_nulls_and_missing_columns(
    spark, tmp_path, caplog, mark
):
    source = tmp_path / "report.csv"
    output = str(tmp_path / "import")
    header = f"{mark}YEAR,DEST,CRS_DEP_TIME,REMARK,DEP_DELAY\r\n"
    source.write_text(
        header + '2025,sfo ,830.0,"a,""b""",-5.00\r\n2025,,x,,NA', encoding="utf-8"
    )
    for _ in range(2):
        report = ingest.run_import(spark, str(source), output)
    assert_same_rows(
        ingest.read_flights(spark, output),
        [(2025, "sfo ", 830, -5), (2025, None, None, None)],
    )
    assert report["rows"] == 2
    assert list(report["nulls"].values()) == [0, 1, 1, 1]
    assert "ORIGIN" in report["missing_columns"] and "ORIGIN" in caplog.text


def test_import_rejects_multiline_values_unless_enabled(spark, tmp_path):
    source = tmp_path / "report.csv"
    output = str(tmp_path / "import")
    source.write_text('YEAR,REMARK,DEST\n2025,"late ""crew""\nand rain",SFO\n')
    with pytest.raises(DataError, match="multiline"):
        ingest.run_import(spark, str(source), output)
    ingest.run_import(spark, str(source), output, multiline=True)
    assert rows(ingest.read_flights(spark, output)) == [(2025, "SFO")]
    source.write_text('YEAR,REMARK,DEST\n2025,5" of snow,SFO\n2025,"a,",SFO\n')
    assert ingest.run_import(spark, str(source), output)["nulls"]["dest_airport"] == 0


def test_cleaning_reports_row_counts_per_step_and_is_idempotent(spark, tmp_path):
    flights = [
        make_flight_row(),
        make_flight_row(),
        make_flight_row(origin="lax"),
        make_flight_row(month=2),
        make_flight_row(delay=None),
    ]
    source = write_report_file(
        tmp_path / "report.csv", [*flights, make_flight_row(dest=None)]
    )
    import_dir, cleaned_dir, recleaned_dir = (
        str(tmp_path / name) for name in ("import", "once", "twice")
    )
    ingest.run_import(spark, source, import_dir)
    report = cleaning.run_cleaning(spark, import_dir, cleaned_dir)
    assert [step["remaining"] for step in report["steps"]] == [6, 5, 4, 3, 2, 2]
    assert (report["rows"], report["nulls"]["dest_airport"]) == (2, 1)
    cleaning.run_cleaning(spark, cleaned_dir, recleaned_dir)
    assert_same_rows(
        ingest.read_flights(spark, recleaned_dir),
        [make_flight_row(), make_flight_row(dest=None)],
    )
    assert (
        cleaning.run_cleaning(spark, import_dir, recleaned_dir, airport="JFK")["rows"]
        == 0
    )
    assert (
        cleaning.run_cleaning(spark, recleaned_dir, cleaned_dir)["steps"][0][
            "remaining"
        ]
        == 0
    )


def test_read_flights_accepts_csv_from_external_tool(spark, tmp_path):
    (tmp_path / "imported.csv").write_text(
        "ORG_AIRPORT,DEPARTURE_DELAY,MONTH\nLAX,-5.0,1\n"
    )
    assert rows(ingest.read_flights(spark, str(tmp_path / "imported.csv"))) == [
        (1, "LAX", -5)
    ]


def test_origin_and_month_filters_are_pushed_down(spark):
    plan = physical_plan(queries.delay_slots(spark, tables("sf0.001")))
    assert "EqualTo(origin,LAX)" in plan and "EqualTo(month,1)" in plan
    assert "carrier" not in plan


def test_reload_overwrites_only_matching_month_partition(spark, tmp_path):
    output = str(tmp_path / "months")
    initial_df = frame(
        spark,
        FLIGHT_SCHEMA,
        make_flight_row(),
        make_flight_row(origin="JFK"),
        make_flight_row(month=2),
    )
    cleaning.overwrite_monthly_partitions(initial_df, output)
    for _ in range(2):
        cleaning.overwrite_monthly_partitions(
            frame(spark, FLIGHT_SCHEMA, make_flight_row(delay=9)), output
        )
    totals_df = cleaning.compute_monthly_totals(spark, output)
    assert_same_rows(totals_df, [(2025, 1, 1, 1, 9), (2025, 2, 1, 1, 4)])


def test_departure_at_2400_rolls_over_to_next_day(spark):
    midnight_rows = [make_flight_row(day=day, departs=2400) for day in (21, 22, 23, 31)]
    excluded_rows = [
        make_flight_row(delay=60),
        make_flight_row(day=32),
        make_flight_row(departs=1260),
        make_flight_row(dest=None),
    ]
    assert_same_rows(
        slots.build_slots(frame(spark, FLIGHT_SCHEMA, *midnight_rows, *excluded_rows)),
        [
            ("train", "SFO", 0, 36000, 1, 4.0, 2.0),
            ("test", "SFO", 0, 36000, 2, 4.0, 4.5),
        ],
    )


@pytest.fixture
def files(spark, either_plan):
    contents = [
        '\ufeff\r\n"MONTH",YEAR,dest,DEST,MONTH\r\n'
        + '1,2025,x,"A,""B""",2\n\n01.0\n1,2,3,4,5,6\n"1,2025',
        "",
        HEADER,
        "YEAR,MONTH\n2025,1\n2024,1\n2025,1",
        "YEAR,MONTH\n2025,1\n2024,2",
    ]
    return frame(spark, "file_id BIGINT, content STRING", *enumerate(contents))


def test_import_uploads_matches_exact_column_names_and_rejects_malformed_lines(
    files, tmp_path, caplog
):
    result = uploads.import_uploads(files, str(tmp_path / "import"))
    first_file_df = result.flights.filter("file_id = 0").select(
        "year", "month", "day", "dest_airport"
    )
    assert_same_rows(first_file_df, [(2025, 1, None, 'A,"B"'), (None, 1, None, None)])
    assert result.flights.count() == 7
    assert_same_rows(result.rejected, [(0, 3, "1,2,3,4,5,6"), (0, 4, '"1,2025')])
    assert sorted(file_id for file_id, _ in result.warnings.collect()) == [0, 1, 3, 4]
    assert "2 file(s) lack DAY_OF_MONTH" in caplog.text
    assert sum(int(message.split()[0]) for message in caplog.messages) == 4


def test_header_and_period_checks_return_one_row_per_upload(files):
    header_results = sorted(rows(uploads.check_headers(files)))
    assert [row[:5] for row in header_results] == [
        (0, 5, 4, 1, 2),
        (1, 0, 0, 0, 0),
        (2, 12, 0, 0, 0),
        (3, 2, 3, 0, 0),
        (4, 2, 2, 0, 0),
    ]
    assert [row[5] for row in header_results][1:3] == [HEADER, ""]
    assert sorted(rows(uploads.check_periods(files))) == [
        (0, 1, 1, "ok", 2025, 1),
        (1, 0, 0, "no_period", None, None),
        (2, 0, 0, "no_period", None, None),
        (3, 1, 2, "multiple_years", None, None),
        (4, 2, 2, "multiple_months", None, None),
    ]


def read_run_statuses(run_dir):
    return [entry["status"] for entry in json.loads((run_dir / "run.json").read_text())]


def test_workflow_stops_at_first_failed_stage(spark, tmp_path):
    with pytest.raises(MissingInputError):
        workflow.run_delay_workflow(spark, str(tmp_path / "absent.csv"), str(tmp_path))
    assert read_run_statuses(tmp_path) == ["failed"]
    multi_year_csv = write_report_file(
        tmp_path / "report.csv", [make_flight_row(), make_flight_row(year=2024)]
    )
    with pytest.raises(DataError, match="2 year"):
        workflow.run_delay_workflow(spark, multi_year_csv, str(tmp_path), resume=True)
    assert read_run_statuses(tmp_path) == ["succeeded", "succeeded", "failed"]


def test_resumed_workflow_skips_completed_stages_and_matches_fresh_run(
    spark, tmp_path, monkeypatch
):
    source = table_path(tables("sf0.001"), "flights")

    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(workflow, "run_training", raise_interrupted)
        workflow.run_delay_workflow(spark, source, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(workflow, "run_import", raise_interrupted)
        workflow.run_delay_workflow(spark, source, str(tmp_path), resume=True)
    assert read_run_statuses(tmp_path) == ["succeeded"] * 3
    expected_df = queries.delay_end_to_end(spark, tables("sf0.001"))
    assert_same_rows(workflow.summarize_run(spark, str(tmp_path)), rows(expected_df))
