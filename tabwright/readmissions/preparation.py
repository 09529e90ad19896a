"""Prepare the curated extract for analysis: normalise time zones and derive category levels."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.categories import category_levels
from tabwright.operators.recoding import normalize_timezones
from tabwright.plans.concurrency import write_together
from tabwright.readmissions.schema import read_extract

# Columns treated as categorical, including some numeric ones.
CATEGORICAL_COLUMNS = (
    *(
        "age",
        "marital",
        "initial_admin",
        "complication_risk",
        "services",
        "gender",
        "timezone",
    ),
    *(f"item{number}" for number in range(1, 9)),
)


def prepare_extract(extract: DataFrame) -> DataFrame:
    """Normalise time zones, leaving unknown zones and all other columns unchanged."""
    return normalize_timezones(extract, "timezone")


def get_category_levels(extract: DataFrame) -> DataFrame:
    """Return the levels and codes of the `CATEGORICAL_COLUMNS` in the prepared extract."""
    return category_levels(prepare_extract(extract), CATEGORICAL_COLUMNS)


def run_preparation(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the `prepared` extract and its category `levels`, and return the saved extract."""
    extract = read_extract(spark, source)
    tables = {
        "prepared": prepare_extract(extract),
        "levels": lambda: get_category_levels(extract),
    }
    return write_together(spark, tables, output)["prepared"]
