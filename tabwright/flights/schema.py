"""Schemas for on-time reports, imported flights and delay requests."""

# Maps the twelve expected on-time report columns to their names after import.
REPORT_COLUMNS = {
    "YEAR": "year",
    "MONTH": "month",
    "DAY_OF_MONTH": "day",
    "DAY_OF_WEEK": "day_of_week",
    "ORIGIN": "org_airport",
    "DEST": "dest_airport",
    "CRS_DEP_TIME": "scheduled_departure",
    "DEP_TIME": "departure_time",
    "DEP_DELAY": "departure_delay",
    "CRS_ARR_TIME": "scheduled_arrival",
    "ARR_TIME": "arrival_time",
    "ARR_DELAY": "arrival_delay",
}

AIRPORT_COLUMNS = ("org_airport", "dest_airport")

FLIGHT_SCHEMA = ", ".join(
    f"{name} {'STRING' if name in AIRPORT_COLUMNS else 'INT'}"
    for name in REPORT_COLUMNS.values()
)

_TYPED_REPORT = (
    "year INT, month INT, day_of_month INT, day_of_week INT, carrier STRING, flight_num INT,"
    " origin STRING, dest STRING, crs_dep_time INT, dep_time STRING, dep_delay STRING,"
    " crs_arr_time INT, arr_time STRING, arr_delay STRING"
)

# Read all CSV columns as strings, because any integer may be formatted as a float, e.g. '830.0'.
REPORT_SCHEMAS = {
    "parquet": _TYPED_REPORT,
    "csv": _TYPED_REPORT.replace("INT", "STRING"),
}

REQUEST_SCHEMA = (
    "request_id BIGINT, received_at TIMESTAMP_NTZ, arrival_airport STRING,"
    " departure_time STRING, arrival_time STRING"
)
