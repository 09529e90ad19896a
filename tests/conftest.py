"""Shared fixtures for the Spark session and source data folders."""

import pytest

from tabwright.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_TABLE_CONFIG, configured, tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Allow two attempts per task so that cluster-style retries can be tested.
    session = build_session("local[*,2]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["small-table plans", "large-table plans"])
def either_plan(request, spark):
    """Run a test with both the small-table and the large-table execution plans."""
    with configured(
        spark, LARGE_TABLE_CONFIG if request.param.startswith("large") else {}
    ):
        yield


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_edge_case_tables(tables("sf0.001"), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["given", "odd"])
def folder(request):
    """Provide the standard tables, then a small variant with nulls, duplicates and skewed keys."""
    return (
        tables("sf0.01")
        if request.param == "given"
        else request.getfixturevalue("odd_folder")
    )
