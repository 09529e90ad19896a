"""What the flight queries return, stated in plain DuckDB SQL. The tests compare the two."""


def _parse_int_sql(text: str) -> str:
    return (
        f"TRY_CAST(regexp_extract({text}, '^ *([+-]?[0-9]+)(\\.0+)? *$', 1) AS INTEGER)"
    )


def _hhmm_to_seconds_sql(hhmm: str) -> str:
    return f"""CASE WHEN {hhmm} = 2400 THEN 0
        WHEN {hhmm} BETWEEN 0 AND 2359 AND {hhmm} % 100 < 60
        THEN {hhmm} // 100 * 3600 + {hhmm} % 100 * 60 END"""


def _date_sql(day: str) -> str:
    return f"TRY_CAST(printf('%04d-%02d-%02d', year, month, {day}) AS DATE)"


FLIGHTS_IMPORT = f"""
SELECT year, month, day_of_month AS day, day_of_week, origin AS org_airport, dest AS dest_airport,
    crs_dep_time AS scheduled_departure, {_parse_int_sql("dep_time")} AS departure_time,
    {_parse_int_sql("dep_delay")} AS departure_delay, crs_arr_time AS scheduled_arrival,
    {_parse_int_sql("arr_time")} AS arrival_time, {_parse_int_sql("arr_delay")} AS arrival_delay
FROM flights
"""

_ALL_CLEANED = f"""
SELECT DISTINCT * FROM ({FLIGHTS_IMPORT})
WHERE departure_delay IS NOT NULL AND scheduled_departure IS NOT NULL
"""

FLIGHTS_CLEAN = (
    f"SELECT * FROM ({_ALL_CLEANED}) WHERE org_airport = 'LAX' AND month = 1"
)

FLIGHTS_CLEANING_FUNNEL = f"""
WITH loaded AS ({FLIGHTS_IMPORT}),
airport AS (FROM loaded WHERE org_airport = 'LAX'),
january AS (FROM airport WHERE month = 1),
once AS (SELECT DISTINCT * FROM january),
delayed AS (FROM once WHERE departure_delay IS NOT NULL),
steps(step, step_name, remaining) AS (
    SELECT 0, 'loaded', count(*) FROM loaded
    UNION ALL SELECT 1, 'airport', count(*) FROM airport
    UNION ALL SELECT 2, 'month', count(*) FROM january
    UNION ALL SELECT 3, 'duplicates', count(*) FROM once
    UNION ALL SELECT 4, 'null_delay', count(*) FROM delayed
    UNION ALL SELECT 5, 'null_schedule', count(scheduled_departure) FROM delayed
)
SELECT step, step_name, coalesce(lag(remaining) OVER (ORDER BY step) - remaining, 0) AS removed,
    remaining
FROM steps
"""

FLIGHTS_NULL_COUNTS = f"""
WITH counts AS (
    SELECT 'imported' AS stage, count(*) AS n_rows, count(COLUMNS(*)) FROM ({FLIGHTS_IMPORT})
    UNION ALL SELECT 'cleaned', count(*), count(COLUMNS(*)) FROM ({FLIGHTS_CLEAN})
)
SELECT stage, name AS column_name, n_rows, n_rows - value AS n_null
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (stage, n_rows)))
"""

FLIGHTS_MONTHLY_LOAD = f"""
SELECT year, month, count(*) AS n_rows, count(DISTINCT org_airport) AS n_origins,
    sum(departure_delay)::BIGINT AS total_delay
FROM ({_ALL_CLEANED}) GROUP BY ALL
"""

FLIGHT_TIMES = f"""
WITH parsed AS (
    SELECT *, {_date_sql("day_of_month")} AS flight_date, {_hhmm_to_seconds_sql("crs_dep_time")} AS hour_depart,
        {_parse_int_sql("dep_time")} AS departed, {_parse_int_sql("arr_time")} AS arrived
    FROM flights
)
SELECT carrier, flight_num, origin, dest, flight_date,
    flight_date + to_seconds(if(crs_dep_time = 2400, 86400, hour_depart)) AS scheduled_departure,
    (isodow(scheduled_departure) - 1)::INTEGER AS weekday, hour_depart,
    {_hhmm_to_seconds_sql("crs_arr_time")} AS hour_arrive, {_hhmm_to_seconds_sql("departed")} AS departure_seconds,
    {_hhmm_to_seconds_sql("arrived")} AS arrival_seconds
FROM parsed
"""

_FIELD = '("([^"]|"")*"|[^",]*)'

_UPLOAD_LINES = f"""
WITH split AS (
    SELECT file_id, list_filter(
        regexp_split_to_array(regexp_replace(content, '^' || chr(65279), ''), '\\r?\\n'),
        lambda line: line <> '') AS lines
    FROM flight_files
),
parsed AS (
    SELECT file_id, place, CASE WHEN regexp_full_match(line, '{_FIELD}(,{_FIELD})*') THEN
        list_transform(regexp_extract_all(line || ',', '{_FIELD},', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) END AS fields
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
),
headers AS (
    SELECT file_id, coalesce(fields, []) AS header
    FROM flight_files LEFT JOIN (FROM parsed WHERE place = 1) USING (file_id)
),
body AS (FROM parsed WHERE place > 1)
"""

FLIGHT_FILES_HEADER_CHECK = f"""{_UPLOAD_LINES}
SELECT file_id, len(header)::INTEGER AS n_columns, count(place) AS n_lines,
    count(place) FILTER (len(fields) < len(header)) AS short_lines,
    count(place) FILTER (fields IS NULL OR len(fields) > len(header)) AS long_lines,
    coalesce(array_to_string(list_filter(
        ['YEAR', 'MONTH', 'DAY_OF_MONTH', 'DAY_OF_WEEK', 'ORIGIN', 'DEST', 'CRS_DEP_TIME',
         'DEP_TIME', 'DEP_DELAY', 'CRS_ARR_TIME', 'ARR_TIME', 'ARR_DELAY'],
        lambda name: NOT list_contains(header, name)), ','), '') AS missing_columns
FROM headers LEFT JOIN body USING (file_id) GROUP BY file_id, header
"""


def _upload_field_sql(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name}')], '')"


FLIGHT_FILES_IMPORT = f"""{_UPLOAD_LINES}
SELECT file_id, {_parse_int_sql(_upload_field_sql("YEAR"))} AS year, {_parse_int_sql(_upload_field_sql("MONTH"))} AS month,
    {_parse_int_sql(_upload_field_sql("DAY_OF_MONTH"))} AS day,
    {_parse_int_sql(_upload_field_sql("DAY_OF_WEEK"))} AS day_of_week,
    {_upload_field_sql("ORIGIN")} AS org_airport, {_upload_field_sql("DEST")} AS dest_airport,
    {_parse_int_sql(_upload_field_sql("CRS_DEP_TIME"))} AS scheduled_departure,
    {_parse_int_sql(_upload_field_sql("DEP_TIME"))} AS departure_time,
    {_parse_int_sql(_upload_field_sql("DEP_DELAY"))} AS departure_delay,
    {_parse_int_sql(_upload_field_sql("CRS_ARR_TIME"))} AS scheduled_arrival,
    {_parse_int_sql(_upload_field_sql("ARR_TIME"))} AS arrival_time,
    {_parse_int_sql(_upload_field_sql("ARR_DELAY"))} AS arrival_delay
FROM headers JOIN body USING (file_id) WHERE len(fields) <= len(header)
"""

FLIGHT_FILES_PERIOD_CHECK = f"""
SELECT file_id, count(DISTINCT month)::INTEGER AS n_months,
    count(DISTINCT year)::INTEGER AS n_years,
    CASE WHEN n_months = 0 OR n_years = 0 THEN 'no_period' WHEN n_months > 1 THEN 'multiple_months'
        WHEN n_years > 1 THEN 'multiple_years' ELSE 'ok' END AS status,
    if(status = 'ok', min(year), NULL) AS year, if(status = 'ok', min(month), NULL) AS month
FROM flight_files LEFT JOIN ({FLIGHT_FILES_IMPORT}) USING (file_id) GROUP BY file_id
"""

_SCHEDULABLE = f"""
SELECT * FROM (
    SELECT *, {_date_sql("day")} + (scheduled_departure = 2400)::INTEGER AS departs_on,
        {_hhmm_to_seconds_sql("scheduled_departure")} AS hour_depart,
        {_hhmm_to_seconds_sql("scheduled_arrival")} AS hour_arrive
    FROM ({_ALL_CLEANED})
)
WHERE departs_on IS NOT NULL AND dest_airport IS NOT NULL AND departure_delay < 60
    AND hour_depart IS NOT NULL AND hour_arrive IS NOT NULL
"""

SLOTS_PER_ORIGIN = f"""
SELECT org_airport, year, month, if(departs_on < {_date_sql("23")}, 'train', 'test') AS split,
    dest_airport, hour_depart, hour_arrive, avg(departure_delay) AS mean_delay
FROM ({_SCHEDULABLE}) WHERE departs_on <> {_date_sql("23")} GROUP BY ALL
"""

DELAY_SLOTS = f"""
SELECT if(departs_on < make_date(year, 1, 23), 'train', 'test') AS split, dest_airport,
    hour_depart, hour_arrive, count(*) AS n_flights, avg(departure_delay) AS mean_delay,
    avg(isodow(departs_on) - 1) AS mean_weekday
FROM ({_SCHEDULABLE})
WHERE org_airport = 'LAX' AND month = 1 AND departs_on <> make_date(year, 1, 23) GROUP BY ALL
"""

DELAY_SLOTS_STREAM = f"""
SELECT org_airport AS origin, year, month, dest_airport AS dest, hour_depart, hour_arrive,
    count(*) AS n_flights, avg(departure_delay) AS mean_delay
FROM ({_SCHEDULABLE}) GROUP BY ALL
"""

DESTINATION_DICTIONARY = f"""
SELECT dest_airport AS airport, (row_number() OVER (ORDER BY dest_airport) - 1)::INTEGER AS code
FROM ({DELAY_SLOTS}) WHERE split = 'train' GROUP BY dest_airport
"""

SLOT_FEATURES = f"""
WITH dictionary AS ({DESTINATION_DICTIONARY}),
coded AS (
    SELECT *, (SELECT count(*) FROM dictionary) AS destinations
    FROM ({DELAY_SLOTS}) LEFT JOIN dictionary ON airport = dest_airport
)
SELECT split, dest_airport, hour_depart, hour_arrive, code AS dest_code,
    (list_transform(range(destinations), lambda place: (place IS NOT DISTINCT FROM code)::INTEGER)
        || [hour_depart, hour_arrive])::DOUBLE[] AS features
FROM coded
"""

SLOT_POLYNOMIAL_FEATURES = f"""
WITH slots AS (SELECT *, [1.0::DOUBLE] || features AS inputs FROM ({SLOT_FEATURES})),
places AS (SELECT unnest(range(1, max(len(inputs)) + 1)) AS place FROM slots),
terms AS (
    SELECT a.place AS i, b.place AS j, row_number() OVER (ORDER BY a.place, b.place) - 1
        AS term_index, count(*) OVER () AS width
    FROM places a JOIN places b ON a.place <= b.place
),
entries AS (
    FROM (SELECT split, dest_airport, hour_depart, hour_arrive, unnest(inputs) AS value,
        generate_subscripts(inputs, 1) AS place FROM slots)
    WHERE value <> 0
)
SELECT split, dest_airport, hour_depart, hour_arrive, term_index,
    a.value * b.value AS term_value, width
FROM entries a JOIN entries b USING (split, dest_airport, hour_depart, hour_arrive)
    JOIN terms ON i = a.place AND j = b.place
"""

_SPACE = "[\\t-\\r\\x{85}\\p{Z}]"


def _strip_whitespace_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _time_validation_sql(side: str) -> str:
    return f"""WHEN NOT regexp_full_match({side}, '[0-9]{{4}}') THEN '{side}_format'
        WHEN {side}[1:2] > '23' THEN '{side}_hour' WHEN {side}[3:4] > '59' THEN '{side}_minute'"""


def _weight(term: str) -> str:
    return f"coalesce((SELECT weight FROM served_weights WHERE term = {term}), 0)"


def _served_prediction_sql(depart: str, arrive: str) -> str:
    airport_term = "'airport_' || code"
    return f"""{_weight("'intercept'")} + {_weight(airport_term)}
        + {_weight("'hour_depart'")} * {depart} + {_weight("'hour_arrive'")} * {arrive}"""


_CHECKED_REQUESTS = f"""
SELECT *, CASE WHEN typed IS NULL OR departure IS NULL OR arrival IS NULL THEN 'missing_field'
    WHEN code IS NULL THEN 'unknown_airport' {_time_validation_sql("departure")} {_time_validation_sql("arrival")}
    ELSE 'ok' END AS status
FROM (
    SELECT *, upper({_strip_whitespace_sql("arrival_airport")}) AS typed,
        {_strip_whitespace_sql("departure_time")} AS departure, {_strip_whitespace_sql("arrival_time")} AS arrival
    FROM delay_requests
) LEFT JOIN served_airports ON airport = typed
"""

REQUESTS_SCORE = f"""
SELECT * EXCLUDE (code), round({_served_prediction_sql("departure_seconds", "arrival_seconds")}, 2)
    AS predicted_departure_delay_minutes
FROM (
    SELECT request_id, typed AS arrival_airport, departure_time, arrival_time, status, code,
        if(status = 'ok', {_hhmm_to_seconds_sql("TRY_CAST(departure AS INTEGER)")}, NULL) AS departure_seconds,
        if(status = 'ok', {_hhmm_to_seconds_sql("TRY_CAST(arrival AS INTEGER)")}, NULL) AS arrival_seconds
    FROM ({_CHECKED_REQUESTS})
)
"""

REQUESTS_VALIDATION_SUMMARY = f"""
SELECT received_at::DATE AS request_date, status, count(*) AS n_rows,
    count(DISTINCT request_id) AS n_requests
FROM ({_CHECKED_REQUESTS}) GROUP BY ALL
"""

SERVED_MODEL_ERRORS = f"""
WITH slots AS (
    SELECT year, month, if(departs_on < {_date_sql("23")}, 'train', 'test') AS split, dest_airport,
        hour_depart, hour_arrive, avg(departure_delay) AS mean_delay
    FROM ({_SCHEDULABLE}) WHERE org_airport = 'LAX' GROUP BY ALL
),
errors AS (
    SELECT year, month, split,
        {_served_prediction_sql("hour_depart", "hour_arrive")} - mean_delay AS miss
    FROM slots LEFT JOIN served_airports ON airport = dest_airport
)
SELECT year, month, split, count(*) AS n, avg(miss * miss) AS mse, sqrt(mse) AS rmse
FROM errors GROUP BY year, month, split
"""
