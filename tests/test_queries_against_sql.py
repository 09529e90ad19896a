"""Tests that each query with reference SQL returns the same columns, types and rows as that SQL."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tabwright.admissions import sql as admissions
from tabwright.churn import sql as churn
from tabwright.cli import QUERIES
from tabwright.flights import sql as flights
from tabwright.readmissions import sql as readmissions
from tabwright.records import sql as records
from tests.support import assert_matches_sql, physical_plan, tables

SQL_BY_QUERY = {
    name: getattr(module, name.upper())
    for module in (flights, admissions, readmissions, churn, records)
    for name in QUERIES
    if hasattr(module, name.upper())
} | {
    "flights_clean_stream": flights.FLIGHTS_CLEAN,
    "requests_score_stream": flights.REQUESTS_SCORE,
    "readmission_dashboard_stream": readmissions.READMISSION_DASHBOARD,
}

# Expected row counts for queries that still return rows when their input tables are empty.
FIXED_ROW_COUNTS = {
    "flights_cleaning_funnel": 6,
    "flights_null_counts": 24,
    "admissions_quality_profile": 52,
    "admissions_distinct_approx": 52,
    "admissions_survey_range_check": 8,
    "admissions_fill_values": 7,
    "readmission_dashboard": 3,
    "readmission_filter_cube": 64,
    "readmission_factor_tests": 18,
    "churn_describe": 19,
    "churn_correlation_matrix": 361,
    "records_normalize": 7,
}


@pytest.fixture
def stored(spark, monkeypatch):
    """Capture written or checkpointed DataFrames, whose plans are not part of the result's plan."""
    df_class, captured_dfs = type(spark.range(0)), []
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: captured_dfs.append(df) or original_write(df)),
    )
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: captured_dfs.append(df) or original_checkpoint(df),
    )
    return captured_dfs


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, folder, stored, name):
    result_df = QUERIES[name](spark, folder)
    for plan in map(physical_plan, [*stored, result_df]):
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert_matches_sql(result_df, SQL_BY_QUERY[name], folder)


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(tables("sf0.001")).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    return str(output_dir)


@pytest.mark.parametrize("name", FIXED_ROW_COUNTS)
def test_report_returns_fixed_row_count_on_empty_tables(spark, empty_folder, name):
    assert len(QUERIES[name](spark, empty_folder).collect()) == FIXED_ROW_COUNTS[name]
