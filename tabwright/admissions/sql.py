"""What the admission queries return, stated in plain DuckDB SQL. The tests compare the two."""

from tabwright.admissions import schema
from tabwright.operators import sql
from tabwright.operators.sql import finite_or_null, long_form
from tabwright.readmissions.sql import AGE_BAND, ZONE_LABEL

_TABLE = "admissions_raw"
_TYPES = dict(column.split() for column in schema.RAW_SCHEMA.split(","))
_TEXTS = [name for name, kind in _TYPES.items() if kind == "STRING"]
_REALS = [name for name, kind in _TYPES.items() if kind == "DOUBLE"]

_NO_NAN = ", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in _REALS)
_NO_MARKERS = ", ".join(
    f"if({name} IN ('', 'NA'), NULL, {name}) AS {name}" for name in _TEXTS
)

ADMISSIONS_PREVIEW = f"""
SELECT (row_number() OVER (ORDER BY caseorder))::INTEGER AS place, * REPLACE ({_NO_NAN})
FROM admissions_raw QUALIFY place <= 10
"""

ADMISSIONS_CSV_ROUND_TRIP = (
    f"SELECT * REPLACE ({_NO_NAN}, {_NO_MARKERS}) FROM admissions_raw"
)

ADMISSIONS_QUALITY_PROFILE = (
    f"WITH present AS (SELECT * REPLACE ({_NO_NAN}) FROM admissions_raw) "
    + " UNION ALL ".join(f"""
        SELECT '{name}' AS column_name,
            '{"text" if name in _TEXTS else "real" if name in _REALS else "integer"}' AS data_type,
            count(*) AS n_rows, count({name}) AS n_present, n_rows - n_present AS n_missing,
            n_missing > 1 OR count(DISTINCT {name}) < n_present AS has_repeats
        FROM present
        """ for name in _TYPES)
)

ADMISSIONS_DESCRIBE = sql.describe(
    _TABLE, [name for name in _TYPES if name not in _TEXTS]
)

ADMISSIONS_VALUE_COUNTS = sql.value_shares(_TABLE, schema.PROFILED_CATEGORICAL_COLUMNS)

ADMISSIONS_CATEGORY_LEVELS = f"""
SELECT column_name, value AS level, (row_number() OVER (PARTITION BY column_name
    ORDER BY if(column_name LIKE 'item_', TRY_CAST(value AS INTEGER), 0), value) - 1)::INTEGER
    AS code
FROM ({long_form(_TABLE, schema.CATEGORICAL_COLUMNS, "VARCHAR")})
WHERE value IS NOT NULL GROUP BY column_name, value
"""

ADMISSIONS_SURVEY_RANGE_CHECK = f"""
SELECT column_name, count(*) FILTER (value BETWEEN 1 AND 8) AS n_valid,
    count(*) FILTER (value < 1) AS n_below, count(*) FILTER (value > 8) AS n_above,
    count(*) FILTER (value IS NULL) AS n_null, min(value) AS min_value, max(value) AS max_value,
    n_below = 0 AND n_above = 0 AS passed
FROM ({long_form(_TABLE, schema.SURVEY_COLUMNS, "INTEGER")}) GROUP BY column_name
"""

ADMISSIONS_REPEATED_IDS = f"""
SELECT column_name, value AS id_value, if(value IS NULL, 'null_key', 'repeated') AS problem,
    count(*) AS n_rows, min(caseorder) AS first_caseorder, max(caseorder) AS last_caseorder
FROM ({long_form(_TABLE, schema.ID_COLUMNS, "VARCHAR")})
GROUP BY column_name, value HAVING n_rows > 1 OR value IS NULL
"""

ADMISSIONS_BOXES = sql.box_stats(_TABLE, schema.PATIENT_MEASURES)

ADMISSIONS_OUTLIERS = f"""
SELECT column_name, caseorder, value AS outlier, if(value < low_fence, 'low', 'high') AS side,
    low_fence, high_fence
FROM ({sql.values_with_fences(_TABLE, schema.PATIENT_MEASURES)})
WHERE value NOT BETWEEN low_fence AND high_fence
"""


def _mode_sql(value: str) -> str:
    return f"""(SELECT {value} AS level FROM admissions_raw WHERE level IS NOT NULL
        GROUP BY level ORDER BY count(*) DESC, level LIMIT 1)"""


_NUMBER_FILLS = {
    "age": ("mean", f"(SELECT avg({finite_or_null('age')}) FROM admissions_raw)"),
    "income": ("mean", f"(SELECT avg({finite_or_null('income')}) FROM admissions_raw)"),
    "children": (
        "median",
        f"(SELECT median({finite_or_null('children')}) FROM admissions_raw)",
    ),
    "initial_days": (
        "median",
        f"(SELECT median({finite_or_null('initial_days')}) FROM admissions_raw)",
    ),
    "overweight": ("mode", _mode_sql(finite_or_null("overweight"))),
    "anxiety": ("mode", _mode_sql(finite_or_null("anxiety"))),
}

ADMISSIONS_FILL_VALUES = (
    " UNION ALL ".join(f"""
        SELECT '{name}' AS column_name, '{method}' AS method, count(*) - count(x) AS n_filled,
            any_value(fill) AS fill_number, NULL::VARCHAR AS fill_text,
            stddev_samp(x) AS std_before, stddev_samp(coalesce(x, fill)) AS std_after
        FROM (SELECT {finite_or_null(name)} AS x, {fill} AS fill FROM admissions_raw)
        """ for name, (method, fill) in _NUMBER_FILLS.items())
    + f"""UNION ALL SELECT 'soft_drink', 'mode', count(*) - count(soft_drink), NULL,
        {_mode_sql("soft_drink")}, NULL, NULL FROM admissions_raw"""
)

_FILLED = ", ".join(
    f"coalesce({finite_or_null(name)}, {fill}) AS {name}"
    for name, (_, fill) in _NUMBER_FILLS.items()
)
_TYPED_FLAGS = ", ".join(
    f"CASE {name} WHEN 'Yes' THEN true WHEN 'No' THEN false END AS {name}"
    for name in schema.FLAG_COLUMNS
)

ADMISSIONS_CLEAN = f"""
SELECT * REPLACE (
    {_FILLED}, {_TYPED_FLAGS}, coalesce(soft_drink, {_mode_sql("soft_drink")}) AS soft_drink,
    CASE gender WHEN 'Female' THEN 'F' WHEN 'Male' THEN 'M' WHEN 'Prefer not to answer' THEN 'NP'
        ELSE gender END AS gender,
    {ZONE_LABEL} AS timezone
)
FROM admissions_raw
"""

ADMISSIONS_CLEANED_KPIS = f"""
SELECT {AGE_BAND} AS age_band, gender, count(*) AS n_rows, count(*) - count(given) AS n_imputed,
    avg({finite_or_null("totalcharge")}) AS average_charge,
    count(*) FILTER (readmis) / nullif(count(readmis), 0) AS readmission_rate
FROM ({ADMISSIONS_CLEAN})
    JOIN (SELECT caseorder, {finite_or_null("age")} AS given FROM admissions_raw) USING (caseorder)
GROUP BY ALL
"""

_ZSCORES = ", ".join(
    f"""({finite_or_null(name)} - avg({finite_or_null(name)}) OVER ())
        / nullif(stddev_samp({finite_or_null(name)}) OVER (), 0) AS {name}"""
    for name in schema.STAY_MEASURES
)

ADMISSIONS_ZSCORES = f"SELECT caseorder, {_ZSCORES} FROM admissions_raw"
