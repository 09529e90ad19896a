"""Schema of the raw admissions file and the column groups used by the jobs."""

SURVEY_COLUMNS = tuple(f"item{number}" for number in range(1, 9))

# Valid range of survey responses (inclusive).
SURVEY_RESPONSE_RANGE = (1, 8)

RAW_SCHEMA = (
    "caseorder BIGINT, customer_id STRING, interaction STRING, uid STRING, city STRING,"
    " state STRING, county STRING, zip INT, lat DOUBLE, lng DOUBLE, population INT, area STRING,"
    " timezone STRING, job STRING, children DOUBLE, age DOUBLE, education STRING,"
    " employment STRING, income DOUBLE, marital STRING, gender STRING, readmis STRING,"
    " vitd_levels DOUBLE, doc_visits INT, full_meals_eaten INT, vitd_supp INT, soft_drink STRING,"
    " initial_admin STRING, highblood STRING, stroke STRING, complication_risk STRING,"
    " overweight DOUBLE, arthritis STRING, diabetes STRING, hyperlipidemia STRING,"
    " backpain STRING, anxiety DOUBLE, allergic_rhinitis STRING, reflux_esophagitis STRING,"
    " asthma STRING, services STRING, initial_days DOUBLE, totalcharge DOUBLE,"
    " additional_charges DOUBLE, " + ", ".join(f"{name} INT" for name in SURVEY_COLUMNS)
)

ID_COLUMNS = ("customer_id", "interaction", "uid")

CATEGORICAL_COLUMNS = (
    "area",
    "education",
    "employment",
    "marital",
    "initial_admin",
    "complication_risk",
    "services",
    *SURVEY_COLUMNS,
)

# Categorical columns whose value counts are profiled before cleaning.
PROFILED_CATEGORICAL_COLUMNS = (
    "gender",
    "area",
    "timezone",
    "education",
    "employment",
    "marital",
    "complication_risk",
    *SURVEY_COLUMNS,
)

FLAG_COLUMNS = (
    "readmis",
    "highblood",
    "stroke",
    "arthritis",
    "diabetes",
    "hyperlipidemia",
    "backpain",
    "allergic_rhinitis",
    "reflux_esophagitis",
    "asthma",
)

PATIENT_MEASURES = ("age", "children", "income")

STAY_MEASURES = (
    "vitd_levels",
    "doc_visits",
    "full_meals_eaten",
    "vitd_supp",
    "totalcharge",
    "additional_charges",
    "population",
)
