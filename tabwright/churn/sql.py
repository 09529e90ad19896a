"""What the churn queries return, stated in plain DuckDB SQL. The tests compare the two."""

from tabwright.operators import sql
from tabwright.operators.sql import finite_or_null

_TABLE = "subscribers"

_MEASURES = [
    "caseorder",
    "children",
    "age",
    "income",
    "outage_sec_perweek",
    "email",
    "contacts",
    "yearly_equip_failure",
    "tenure",
    "monthlycharge",
    "bandwidth_gb_year",
    *(f"item{number}" for number in range(1, 9)),
]

INCOME_CLASS_COUNTS = """
SELECT internetservice, count(*) FILTER (income < 30000) AS lower_class,
    count(*) FILTER (income >= 30000 AND income < 60000) AS lower_middle,
    count(*) FILTER (income >= 60000 AND income < 100000) AS middle,
    count(*) FILTER (income >= 100000 AND income < 150000) AS upper_middle,
    count(*) FILTER (income >= 150000 AND NOT isnan(income)) AS upper_class
FROM subscribers GROUP BY internetservice
"""

CHURN_SERVICE_COUNTS = (
    "SELECT internetservice, count(*) AS n FROM subscribers GROUP BY ALL"
)

CHURN_DESCRIBE = sql.describe(_TABLE, _MEASURES)

CHURN_CORRELATION_MATRIX = sql.correlations(_TABLE, _MEASURES, _MEASURES)

CHURN_CHARGE_CORRELATIONS = f"""
SELECT column_a AS column_name, n, r FROM ({sql.correlations(_TABLE, _MEASURES, ["monthlycharge"])})
"""

CHURN_MEAN_CHARGE = f"""
SELECT churn, count({finite_or_null("monthlycharge")}) AS n, avg({finite_or_null("monthlycharge")}) AS mean_charge
FROM subscribers WHERE churn IS NOT NULL GROUP BY churn
"""

CHURN_CHARGE_HISTOGRAM = f"""
SELECT * EXCLUDE (density) FROM ({sql.histogram(_TABLE, "monthlycharge", "30")})
"""


def _kde_sql(group: str, col: str, points: int, overhang: int) -> str:
    """Every value's kernel at every grid point of its group."""
    return f"""
    WITH xs AS (
        SELECT {group} AS class, {col} AS value FROM subscribers
        WHERE isfinite({col}) AND class IS NOT NULL
    ),
    curves AS (
        SELECT class, count(*) AS n, stddev_samp(value) * pow(n, -0.2) AS h,
            min(value) - {overhang} * h AS lo, max(value) + {overhang} * h AS hi,
            quantile_cont(value, [0.25, 0.5, 0.75]) AS quartiles
        FROM xs GROUP BY class HAVING count(DISTINCT value) > 1
    ),
    grid AS (
        SELECT *, lo + (hi - lo) * point / {points - 1} AS x
        FROM (SELECT *, unnest(range({points}))::INTEGER AS point FROM curves)
    )
    SELECT *, if(height < 1e-12, 0, height) AS density FROM (
        SELECT grid.*, avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
        FROM grid JOIN xs USING (class) GROUP BY ALL
    )
    """


CHURN_CHARGE_DENSITY = f"""
SELECT point, x, density, density * n * (hi - lo) / 30 AS scaled_count
FROM ({_kde_sql("'all'", "monthlycharge", 200, 0)})
"""

CHURN_BANDWIDTH_VIOLIN = f"""
SELECT class AS churn, point, x, density, n, quartiles[1] AS q1, quartiles[2] AS median,
    quartiles[3] AS q3
FROM ({_kde_sql("churn", "bandwidth_gb_year", 100, 2)})
"""

CHURN_TENURE_BOX = sql.box_stats(_TABLE, ["tenure"])

CHURN_CHARGE_BOXES = f"""
SELECT * EXCLUDE (column_name)
FROM ({sql.box_stats(_TABLE, ["monthlycharge"], ["internetservice"])})
"""

CHURN_SCATTER_GRID = f"""
SELECT churn, x_bin AS tenure_bin, y_bin AS charge_bin, n
FROM ({sql.scatter_grid(_TABLE, "tenure", "monthlycharge", 30, ["churn"])})
"""

CHURN_DUMMIES = f"""
WITH cells AS (
    {sql.long_form(_TABLE, ["contract", "internetservice", "gender", "churn"], "VARCHAR")}
),
levels AS (
    SELECT column_name, value AS level FROM cells WHERE value IS NOT NULL
    GROUP BY column_name, value QUALIFY value > min(value) OVER (PARTITION BY column_name)
)
SELECT caseorder, column_name || '_' || level AS dummy,
    (value IS NOT DISTINCT FROM level)::INTEGER AS flag
FROM cells JOIN levels USING (column_name)
"""


def _zscore_sql(col: str) -> str:
    value = finite_or_null(col)
    deviation = f"coalesce(nullif(stddev_pop({value}) OVER (), 0), 1)"
    return f"({value} - avg({value}) OVER ()) / {deviation}"


CHURN_PREPARE = f"""
SELECT *, CASE WHEN monthly_charge > -1 THEN ln(1 + monthly_charge) END AS log_monthly_charge
FROM (
    SELECT caseorder AS case_order, area, job, children, age, {finite_or_null("income")} AS income,
        {finite_or_null("outage_sec_perweek")} AS outage_sec_perweek, email, contacts,
        yearly_equip_failure, techie, port_modem, tablet, phone, multiple AS multiple_lines,
        onlinesecurity AS online_security, onlinebackup AS online_backup,
        deviceprotection AS device_protection, techsupport AS tech_support,
        streamingtv AS streaming_tv, streamingmovies AS streaming_movies,
        paperlessbilling AS paperless_billing, paymentmethod AS payment_method,
        {_zscore_sql("tenure")} AS tenure, {_zscore_sql("monthlycharge")} AS monthly_charge,
        {_zscore_sql("bandwidth_gb_year")} AS bandwidth_gb_year, item1 AS timely_response,
        item2 AS timely_fixes, item3 AS timely_replacements, item4 AS reliability,
        item5 AS options, item6 AS respectful_response, item7 AS courteous_exchange,
        item8 AS active_listening, if(contract = 'One year', 1, 0) AS contract_one_year,
        if(contract = 'Two Year', 1, 0) AS contract_two_year,
        if(internetservice = 'Fiber Optic', 1, 0) AS internet_service_fiber_optic,
        if(internetservice = 'None', 1, 0) AS internet_service_none,
        if(gender = 'Male', 1, 0) AS gender_male,
        if(gender = 'Nonbinary', 1, 0) AS gender_nonbinary, if(churn = 'Yes', 1, 0) AS churn_yes
    FROM subscribers
)
"""
