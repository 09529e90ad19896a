"""A deliberately damaged copy of the test tables. All the odd values are made up for the tests."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_STRINGS = [
    "",
    " ",
    "All",
    "NA",
    "None",
    'say "hi", \\ then\nleave',
    "\u00e9\U0001f600",
    " x\t",
]
EDGE_CASE_FLOATS = [math.nan, math.inf, -math.inf, -0.0]
EDGE_CASE_INTEGERS = [-1, 0, 2400, 100_000]

# Per table: the non-null columns, and the (column, value) hot key set on about a third of the rows.
CORRUPTION_SPECS = {
    "flights": (
        ["year", "month", "day_of_month", "day_of_week", "origin"],
        ("origin", "LAX"),
    ),
    "delay_requests": (["request_id", "received_at"], ("departure_time", "0830")),
    "admissions_raw": (["caseorder"], ("customer_id", "C1")),
    "readmissions": (["caseorder"], ("zip", -42)),
    "subscribers": (["caseorder"], ("monthlycharge", 150.0)),
    "medical_records": ([], ("patient_id", None)),
    "medical_updates": (["update_id", "sent_at"], ("patient_id", 7)),
    "fitness_staging": ([], ("average_battery_life", 2)),
}
KEYLESS_TABLES = (
    "flights",
    "delay_requests",
    "medical_records",
    "medical_updates",
    "fitness_staging",
)
UNCHANGED_TABLES = ("flight_files", "served_airports", "served_weights")


def _get_edge_case_values(data_type: pa.DataType) -> list:
    if pa.types.is_string(data_type) or pa.types.is_large_string(data_type):
        return EDGE_CASE_STRINGS
    if pa.types.is_floating(data_type):
        return EDGE_CASE_FLOATS
    return EDGE_CASE_INTEGERS if pa.types.is_integer(data_type) else []


def write_edge_case_tables(source: str, target: Path) -> str:
    """Write multi-file copies of the tables with nulls, edge cases, duplicates and a hot key."""
    rng = random.Random(1)
    for name in UNCHANGED_TABLES:
        pq.write_table(
            pq.read_table(f"{source}/{name}.parquet"), target / f"{name}.parquet"
        )
    for name, (non_null_columns, (hot_column, hot_value)) in CORRUPTION_SPECS.items():
        table = pq.read_table(f"{source}/{name}.parquet")
        # Deduplicate now and add duplicates after corruption, so rows sharing an ID stay identical.
        rows = list({tuple(row.values()): row for row in table.to_pylist()}.values())
        for row in rows:
            if rng.random() < 1 / 3:
                row[hot_column] = hot_value
            for field in table.schema:
                if field.name not in non_null_columns and rng.random() < 0.03:
                    row[field.name] = rng.choice(
                        [None, None, *_get_edge_case_values(field.type)]
                    )
        if name in KEYLESS_TABLES:
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        (target / f"{name}.parquet").mkdir()
        for part in range(3):
            corrupted = pa.Table.from_pylist(rows[part::3], table.schema)
            pq.write_table(
                corrupted, target / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(target)
