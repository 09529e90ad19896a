"""Test helpers for comparing Spark results with independent reference results."""

import io
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright import settings
from tabwright.plans.sizing import create_local_df

_DUCKDB_TYPES = {
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
    "array<double>": "DOUBLE[]",
}

# Thresholds that force small tables to use the query plans intended for very large ones.
LARGE_TABLE_CONFIG = {
    settings.SMALL_TABLE_BYTES.key: "0",
    settings.HOT_KEY_ROWS.key: "20",
    settings.FAN_OUT.key: "1",
    settings.LARGE_FILE_BYTES.key: "30",
    settings.QUANTILE_SORT_ROWS.key: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def tables(scale_factor: str) -> str:
    """Return the test data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@contextmanager
def configured(spark: SparkSession, properties: dict[str, str]) -> Iterator[None]:
    """Set session properties for the duration of a block."""
    original_conf = {key: spark.conf.get(key, None) for key in properties}
    for key, value in properties.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def query_duckdb(data_dir: str, query: str) -> pd.DataFrame:
    """Run a DuckDB query on the tables in `data_dir` and return a pandas DataFrame."""
    return connect_duckdb(data_dir).execute(query).df()


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples, preserving order."""
    return [tuple(row) for row in df.collect()]


def _to_python_value(value: object) -> object:
    return value.item() if isinstance(value, np.generic) else value


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        in_tolerance = math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
        return in_tolerance or (math.isnan(actual) and math.isnan(expected))
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, comparing doubles with a relative tolerance."""

    def normalize_rows(table: Iterable[Sequence]) -> list[list]:
        return sorted(
            ([_to_python_value(value) for value in row] for row in table), key=_sort_key
        )

    actual_rows = normalize_rows(
        rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = normalize_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        pairs = zip(left, right, strict=True)
        assert all(_is_close(*pair, tolerance) for pair in pairs), f"{left} != {right}"


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    cursor = connect_duckdb(data_dir).execute(query)
    schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
        for name, dtype in actual_df.dtypes
    ]
    assert schema == [(name, str(dtype)) for name, dtype, *_ in cursor.description]
    assert_same_rows(actual_df, cursor.fetchall())


def frame(spark: SparkSession, schema: str, *values: object) -> DataFrame:
    """Create a small DataFrame. Single-column rows may be scalars instead of tuples."""
    return create_local_df(
        spark, [v if isinstance(v, tuple) else (v,) for v in values], schema
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, schema: str, *values: object
) -> list:
    """Evaluate an expression on the given rows and return the results in order."""
    return [
        result
        for (result,) in frame(spark, schema, *values).select(expression).collect()
    ]


def physical_plan(df: DataFrame) -> str:
    """Return the formatted `explain` output as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = [
        n for _, n in df.checkpoint().groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)
