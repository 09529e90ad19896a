"""Tests for the CLI, run in-process on the test Spark session."""

import json

import pytest

from tabwright import cli
from tabwright.models.ridge_model import load_model
from tabwright.sources.csv_files import read_csv
from tabwright.sources.reports import read_report
from tabwright.sources.tables import scan_table, table_path
from tests.support import assert_same_rows, connect_duckdb, rows, tables

SMALL_SF_DIR = tables("sf0.001")


@pytest.mark.parametrize(
    "command", [[], ["query"], *([name] for name in cli.JOBS)], ids=" ".join
)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert "usage: tabwright" in capsys.readouterr().out


def test_batch_and_streaming_scores_match_for_trained_model(spark, tmp_path, capsys):
    flights = table_path(SMALL_SF_DIR, "flights")
    requests = table_path(SMALL_SF_DIR, "delay_requests")
    run_dir, batch_dir, stream_dir = (
        str(tmp_path / name) for name in ("run", "batch", "stream")
    )
    assert (
        cli.main(["delay-run", flights, run_dir, "--num-alphas", "3", "--order", "2"])
        == 0
    )
    assert [stage["status"] for stage in json.loads(capsys.readouterr().out)] == [
        "succeeded"
    ] * 3
    assert [fit["alpha"] for fit in read_report(spark, f"{run_dir}/train")["fits"]] == [
        0,
        0.2,
        0.4,
    ]
    assert load_model(spark, f"{run_dir}/train/model").design.order == 2
    assert scan_table(spark, f"{run_dir}/train/chart/line").count() == 100
    assert cli.main(["delay-score", requests, f"{run_dir}/train/model", batch_dir]) == 0
    assert (
        cli.main(["delay-score-stream", requests, f"{run_dir}/train/model", stream_dir])
        == 0
    )
    assert_same_rows(scan_table(spark, stream_dir), rows(scan_table(spark, batch_dir)))


def test_query_saves_result(spark, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "churn_mean_charge",
                SMALL_SF_DIR,
                "--save",
                str(tmp_path / "means"),
            ]
        )
        == 0
    )
    assert read_csv(spark, str(tmp_path / "means")).columns == [
        "churn",
        "n",
        "mean_charge",
    ]


def test_query_results_match_for_csv_and_parquet_input(spark, tmp_path):
    connect_duckdb(SMALL_SF_DIR).execute(
        f"COPY subscribers TO '{tmp_path}/subscribers.csv' (NULLSTR 'NA')"
    )
    options = ["--null-text", "NA", "--save", f"{tmp_path}/means.parquet"]
    assert cli.main(["query", "churn_mean_charge", str(tmp_path), *options]) == 0
    expected = rows(cli.QUERIES["churn_mean_charge"](spark, SMALL_SF_DIR))
    assert_same_rows(scan_table(spark, f"{tmp_path}/means.parquet"), expected)


def test_missing_input_returns_nonzero_exit_code(spark, tmp_path, capsys):
    assert (
        cli.main(
            ["flights-import", str(tmp_path / "absent.csv"), str(tmp_path / "out")]
        )
        == 1
    )
    assert "input not found" in capsys.readouterr().err
