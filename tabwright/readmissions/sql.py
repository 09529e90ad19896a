"""What the readmission queries return, stated in plain DuckDB SQL. The tests compare the two."""

from collections.abc import Sequence

from tabwright.operators import sql
from tabwright.readmissions.preparation import CATEGORICAL_COLUMNS
from tabwright.readmissions.schema import FACTORS

_TABLE = "readmissions"
_RATE = "count(*) FILTER (readmis = 'Yes') / nullif(count(readmis), 0)"
_CHARGE = f"avg({sql.finite_or_null('totalcharge')})"

AGE_BAND = """CASE WHEN age >= 80 THEN '80+' WHEN age >= 65 THEN '65-79' WHEN age >= 50 THEN '50-64'
    WHEN age >= 35 THEN '35-49' WHEN age >= 18 THEN '18-34' END"""

READMISSION_DASHBOARD = f"""
WITH service_rates AS (SELECT services, {_RATE} AS rate FROM readmissions GROUP BY services)
SELECT 'patients_by_admission' AS view_name, initial_admin AS member,
    count(customer_id)::DOUBLE AS measure FROM readmissions GROUP BY ALL
UNION ALL SELECT 'charge_by_age', {AGE_BAND}, {_CHARGE} FROM readmissions GROUP BY ALL
UNION ALL SELECT 'rate_by_risk', complication_risk, {_RATE} FROM readmissions GROUP BY ALL
UNION ALL SELECT 'rate_by_service', services, rate FROM service_rates
UNION ALL SELECT 'average_charge', 'All', {_CHARGE} FROM readmissions
UNION ALL SELECT 'readmission_rate', 'All', {_RATE} FROM readmissions
UNION ALL SELECT 'service_reference', 'All', avg(rate) FROM service_rates
"""

READMISSION_RATE_BY_SERVICE = f"""
SELECT *, avg(rate) OVER () AS reference_rate FROM (
    SELECT services, count(readmis) AS n_known, count(*) FILTER (readmis = 'Yes') AS n_readmitted,
        {_RATE} AS rate
    FROM readmissions
    WHERE complication_risk IN ('High', 'Medium')
        AND initial_admin IN ('Emergency Admission', 'Observation Admission')
    GROUP BY services
)
"""


def _filter_selections_sql(a: str, b: str, c: str) -> str:
    return f"unnest(['All', '{a}', '{b}', '{c}', '{a},{b}', '{a},{c}', '{b},{c}', '{a},{b},{c}'])"


READMISSION_FILTER_CUBE = f"""
WITH risks AS (SELECT {_filter_selections_sql("High", "Low", "Medium")} AS risk_selection),
settings AS (
    SELECT *, {_filter_selections_sql("Elective Admission", "Emergency Admission", "Observation Admission")}
        AS admission_selection
    FROM risks
)
SELECT risk_selection, admission_selection, count(caseorder) AS n_rows,
    {_CHARGE} AS average_charge, {_RATE} AS readmission_rate
FROM settings LEFT JOIN readmissions
    ON (risk_selection = 'All' OR list_contains(split(risk_selection, ','), complication_risk))
    AND (admission_selection = 'All'
        OR list_contains(split(admission_selection, ','), initial_admin))
GROUP BY ALL
"""

READMISSION_KPIS_BY_ZIP = f"""
SELECT zip, printf('%05d', zip) AS zip_label, n_rows,
    if(dollars < 0, '-$', '$') || format('{{:,}}', abs(dollars)) AS charge_label,
    (tenths // 10) || '.' || (tenths % 10) || '%' AS rate_label
FROM (
    SELECT zip, count(*) AS n_rows, round({_CHARGE})::HUGEINT AS dollars,
        (2000 * count(*) FILTER (readmis = 'Yes') + count(readmis))
            // nullif(2 * count(readmis), 0) AS tenths
    FROM readmissions WHERE zip IS NOT NULL GROUP BY zip
)
"""


def _chi_square_cells_sql(factors: Sequence[str]) -> str:
    """Every cell of each factor's table with the test. The tail is the gamma function's series."""
    return f"""
    WITH pairs AS (
        SELECT column_name AS factor, value AS level, readmis
        FROM ({sql.long_form(_TABLE, factors, "VARCHAR", "readmis")})
        WHERE value IS NOT NULL AND readmis IS NOT NULL
    ),
    cells AS (
        SELECT factor, level, readmis, coalesce(seen, 0) AS observed, n, dof,
            level_total * outcome_total / n AS expected
        FROM (SELECT factor, level, count(*) AS level_total FROM pairs GROUP BY ALL)
        JOIN (SELECT factor, readmis, count(*) AS outcome_total FROM pairs GROUP BY ALL)
            USING (factor)
        JOIN (SELECT factor, count(*) AS n,
                ((count(DISTINCT level) - 1) * (count(DISTINCT readmis) - 1))::INTEGER AS dof
            FROM pairs GROUP BY ALL) USING (factor)
        LEFT JOIN (SELECT *, count(*) AS seen FROM pairs GROUP BY ALL)
            USING (factor, level, readmis)
    ),
    statistics AS (
        SELECT factor, dof,
            sum(pow(greatest(abs(observed - expected) - if(dof = 1, 0.5, 0), 0), 2) / expected)
                AS chi_square
        FROM cells GROUP BY ALL
    ),
    tests AS (
        SELECT factor, chi_square, CASE WHEN chi_square = 0 THEN 1 ELSE 1 - list_sum(list_transform(
            range(chi_square::BIGINT + 200), lambda k: exp((dof / 2 + k) * ln(chi_square / 2)
                - chi_square / 2 - lgamma(dof / 2 + k + 1)))) END AS tail
        FROM statistics
    )
    SELECT *, abs(round(tail, 6)) AS p_value, tail < 0.05 AS rejected
    FROM cells JOIN tests USING (factor)
    """


READMISSION_OVERWEIGHT_TEST = f"""
SELECT readmis, level AS overweight, observed, expected, chi_square, dof, p_value, rejected
FROM ({_chi_square_cells_sql(["overweight"])})
"""

READMISSION_FACTOR_TESTS = f"""
SELECT DISTINCT factor, n, chi_square, dof, p_value, rejected FROM ({_chi_square_cells_sql(FACTORS)})
"""

OVERWEIGHT_GENDER_CROSSTAB = """
WITH known AS (FROM readmissions WHERE overweight IS NOT NULL AND gender IS NOT NULL),
grid AS (
    SELECT DISTINCT overweight, unnest((SELECT list(DISTINCT gender) FROM known)) AS gender
    FROM known
)
SELECT 'cell' AS kind, overweight, gender, count(caseorder) AS n
FROM grid LEFT JOIN known USING (overweight, gender) GROUP BY ALL
UNION ALL SELECT 'row_total', overweight, 'All', count(*) FROM known GROUP BY ALL
UNION ALL SELECT 'column_total', 'All', gender, count(*) FROM known GROUP BY ALL
UNION ALL SELECT 'grand_total', 'All', 'All', count(*) FROM known
"""

OVERWEIGHT_GENDER_BARS = f"""
SELECT gender, overweight, n FROM ({OVERWEIGHT_GENDER_CROSSTAB}) WHERE kind = 'cell'
"""

READMISSION_CATEGORY_SHARES = sql.value_shares(
    _TABLE, ["marital", "complication_risk", "gender", "overweight"]
)

READMISSION_DESCRIBE = sql.describe(
    _TABLE, ["totalcharge", "additional_charges", "vitd_levels"]
)

CHARGE_HISTOGRAM = sql.histogram(_TABLE, "totalcharge", "20")

_AUTO_BINS = """if(lo = hi, 1, ceil((hi - lo)
    / least(nullif(2 * iqr / cbrt(n), 0), (hi - lo) / (log2(n) + 1))))"""

ADDITIONAL_CHARGE_HISTOGRAM_AUTO = f"""
SELECT * EXCLUDE (density) FROM ({sql.histogram(_TABLE, "additional_charges", _AUTO_BINS)})
"""

ADDITIONAL_CHARGE_BY_AGE = f"""
SELECT {AGE_BAND} AS band, count({sql.finite_or_null("additional_charges")}) AS n,
    avg({sql.finite_or_null("additional_charges")}) AS mean
FROM readmissions GROUP BY ALL
"""

VITAMIN_D_CHARGE_GRID = f"""
SELECT x_bin AS charge_bin, y_bin AS vitamin_d_bin, n
FROM ({sql.scatter_grid(_TABLE, "additional_charges", "vitd_levels", 30)})
"""

VITAMIN_D_CHARGE_CORRELATIONS = f"""
SELECT column_a AS column_name, n, r
FROM ({sql.correlations(_TABLE, ["totalcharge", "additional_charges"], ["vitd_levels"])})
"""

# The label that `timezone` collapses to.
ZONE_LABEL = """
    CASE
        WHEN lower(timezone) SIMILAR TO 'america/(new_york|detroit|toronto|kentucky/louisville)'
            OR lower(timezone)
                SIMILAR TO 'america/indiana/(indianapolis|vincennes|marengo|winamac|vevay)'
            THEN 'Eastern Daylight Time'
        WHEN lower(timezone) SIMILAR TO
            'america/(chicago|menominee|indiana/(tell_city|knox)|north_dakota/(beulah|new_salem))'
            THEN 'Central Daylight Time'
        WHEN lower(timezone) IN ('america/denver', 'america/boise') THEN 'Mountain Daylight Time'
        WHEN lower(timezone) = 'america/phoenix' THEN 'Mountain Standard Time'
        WHEN lower(timezone) = 'america/los_angeles' THEN 'Pacific Daylight Time'
        WHEN lower(timezone) SIMILAR TO 'america/(anchorage|nome|sitka|yakutat)'
            THEN 'Alaska Daylight Time'
        WHEN lower(timezone) = 'america/puerto_rico' THEN 'Atlantic Standard Time'
        WHEN lower(timezone) IN ('america/adak', 'america/honolulu', 'pacific/honolulu')
            THEN 'Hawaii-Aleutian Standard Time'
        ELSE timezone END"""

READMISSION_PREPARE = f"SELECT * REPLACE ({ZONE_LABEL} AS timezone) FROM {_TABLE}"

READMISSION_CATEGORY_LEVELS = f"""
SELECT column_name, value AS level, (row_number() OVER (PARTITION BY column_name ORDER BY
    if(column_name SIMILAR TO 'age|item.', TRY_CAST(value AS INTEGER), 0), value) - 1)::INTEGER
    AS code
FROM ({sql.long_form(f"({READMISSION_PREPARE})", CATEGORICAL_COLUMNS, "VARCHAR")})
WHERE value IS NOT NULL GROUP BY column_name, value
"""
