"""Schema and reader for the accounts file."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.sources.inputs import read_input

ACCOUNT_SCHEMA = (
    "caseorder BIGINT, customer_id STRING, interaction STRING, city STRING, state STRING,"
    " county STRING, zip INT, lat DOUBLE, lng DOUBLE, population INT, area STRING, job STRING,"
    " children INT, age INT, income DOUBLE, marital STRING, gender STRING, churn STRING,"
    " outage_sec_perweek DOUBLE, email INT, contacts INT, yearly_equip_failure INT,"
    " techie STRING, contract STRING, port_modem STRING, tablet STRING, internetservice STRING,"
    " phone STRING, multiple STRING, onlinesecurity STRING, onlinebackup STRING,"
    " deviceprotection STRING, techsupport STRING, streamingtv STRING, streamingmovies STRING,"
    " paperlessbilling STRING, paymentmethod STRING, tenure DOUBLE, monthlycharge DOUBLE,"
    " bandwidth_gb_year DOUBLE, "
    + ", ".join(f"item{number} INT" for number in range(1, 9))
)

# Maps raw column names and numbered survey items to descriptive snake_case names.
COLUMN_RENAMES = {
    "caseorder": "case_order",
    "internetservice": "internet_service",
    "multiple": "multiple_lines",
    "onlinesecurity": "online_security",
    "onlinebackup": "online_backup",
    "deviceprotection": "device_protection",
    "techsupport": "tech_support",
    "streamingtv": "streaming_tv",
    "streamingmovies": "streaming_movies",
    "paperlessbilling": "paperless_billing",
    "paymentmethod": "payment_method",
    "monthlycharge": "monthly_charge",
    "item1": "timely_response",
    "item2": "timely_fixes",
    "item3": "timely_replacements",
    "item4": "reliability",
    "item5": "options",
    "item6": "respectful_response",
    "item7": "courteous_exchange",
    "item8": "active_listening",
}

# Columns that identify or locate the account holder. They are excluded from the analysis.
PII_COLUMNS = (
    "customer_id",
    "interaction",
    "city",
    "state",
    "county",
    "zip",
    "lat",
    "lng",
    "population",
    "marital",
)


def read_accounts(
    spark: SparkSession, source: str, *, reused: bool = False
) -> DataFrame:
    """Read accounts from Parquet or CSV with a header. 'None' is an internet service value, not a null."""
    return read_input(spark, source, ACCOUNT_SCHEMA, reused=reused, null_text="NA")
