"""Schema of the curated readmissions extract."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.sources.inputs import read_input

EXTRACT_SCHEMA = (
    "caseorder BIGINT, customer_id STRING, interaction STRING, uid STRING, city STRING,"
    " state STRING, county STRING, zip INT, lat DOUBLE, lng DOUBLE, population INT, area STRING,"
    " timezone STRING, job STRING, children INT, age INT, income DOUBLE, marital STRING,"
    " gender STRING, readmis STRING, vitd_levels DOUBLE, doc_visits INT, full_meals_eaten INT,"
    " vitd_supp INT, initial_admin STRING, services STRING, initial_days DOUBLE,"
    " totalcharge DOUBLE, additional_charges DOUBLE, soft_drink STRING, highblood STRING,"
    " stroke STRING, complication_risk STRING, overweight STRING, arthritis STRING,"
    " diabetes STRING, hyperlipidemia STRING, backpain STRING, anxiety STRING,"
    " allergic_rhinitis STRING, reflux_esophagitis STRING, asthma STRING, "
    + ", ".join(f"item{number} INT" for number in range(1, 9))
)

# Categorical columns that may be associated with readmission.
FACTORS = (
    "area",
    "marital",
    "gender",
    "initial_admin",
    "services",
    "complication_risk",
    "soft_drink",
    "highblood",
    "stroke",
    "overweight",
    "arthritis",
    "diabetes",
    "hyperlipidemia",
    "backpain",
    "anxiety",
    "allergic_rhinitis",
    "reflux_esophagitis",
    "asthma",
)


def read_extract(spark: SparkSession, source: str) -> DataFrame:
    """Read the extract from Parquet, or from CSV with a header row using the declared schema."""
    return read_input(spark, source, EXTRACT_SCHEMA)
