"""What the record queries return, stated in plain DuckDB SQL. The tests compare the two.

Where a query is free to choose its surrogate ids, the statement gives its other columns.
"""


def _parse_date_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        AND {text} NOT LIKE '%/0000' THEN try_strptime({text}, '%m/%d/%Y')::DATE END"""


_VERSIONS = f"""
SELECT patient_id, name, {_parse_date_sql("date_of_birth")} AS date_of_birth, gender FROM medical_records
"""

_LINKS = "medical_records JOIN fitness_staging ON tracker = model_name"

PATIENTS_LOAD = f"""
SELECT row_number() OVER (ORDER BY patient_id NULLS LAST, name NULLS LAST,
    date_of_birth NULLS LAST, gender NULLS LAST) AS id, *
FROM (SELECT DISTINCT * FROM ({_VERSIONS}))
"""

PATIENT_DETAILS_WITHOUT_IDS = f"""
SELECT 'medical_conditions' AS table_name, patient_id, medical_conditions AS detail,
    NULL::DATE AS appointment_date FROM medical_records WHERE medical_conditions <> ''
UNION ALL SELECT 'medications', patient_id, medications, NULL FROM medical_records
    WHERE medications <> ''
UNION ALL SELECT 'allergies', patient_id, allergies, NULL FROM medical_records
    WHERE allergies <> ''
UNION ALL SELECT 'appointments', patient_id, NULL, {_parse_date_sql("last_appointment_date")}
    FROM medical_records WHERE last_appointment_date <> ''
"""

TRACKER_LINKS_WITHOUT_IDS = f"""
SELECT patient_id, model_name, brand_name, color, selling_price FROM {_LINKS}
"""

RECORDS_NORMALIZE = f"""
WITH keys AS (
    SELECT table_name, patient_id FROM ({PATIENT_DETAILS_WITHOUT_IDS})
    UNION ALL SELECT 'patients', patient_id FROM ({PATIENTS_LOAD})
    UNION ALL SELECT 'trackers', patient_id FROM {_LINKS}
    UNION ALL SELECT 'fitness_records', NULL FROM fitness_staging
)
SELECT table_name, count(*) AS n_rows,
    if(table_name = 'fitness_records', NULL, count(DISTINCT patient_id)) AS n_patients,
    n_rows AS n_ids, n_rows AS max_id
FROM keys GROUP BY table_name
"""

PATIENT_EXPORT_WITHOUT_IDS = f"""
SELECT dense_rank() OVER (ORDER BY lower(name) NULLS LAST) AS name_rank, *
FROM (SELECT DISTINCT * FROM ({_VERSIONS}))
LEFT JOIN (SELECT patient_id, medical_conditions AS medical_condition FROM medical_records
    WHERE medical_conditions <> '') USING (patient_id)
LEFT JOIN (SELECT patient_id, medications FROM medical_records WHERE medications <> '')
    USING (patient_id)
LEFT JOIN (SELECT patient_id, allergies FROM medical_records WHERE allergies <> '')
    USING (patient_id)
LEFT JOIN (SELECT patient_id, {_parse_date_sql("last_appointment_date")} AS last_appointment_date
    FROM medical_records WHERE last_appointment_date <> '') USING (patient_id)
LEFT JOIN (SELECT patient_id, fitness_staging.* FROM {_LINKS}) USING (patient_id)
"""

PATIENT_DEVICE_REPORT = f"""
SELECT name, date_of_birth, medical_condition, medications, allergies, last_appointment_date,
    brand_name || ' ' || model_name AS device_model
FROM ({PATIENT_EXPORT_WITHOUT_IDS})
"""

TRACKER_MODEL_COUNTS = f"""
SELECT model_name, count(patient_id) AS user_count,
    count(DISTINCT patient_id) AS distinct_patients,
    rank() OVER (ORDER BY user_count DESC) AS place
FROM {_LINKS} GROUP BY model_name
"""

DEVICES_SHORT_BATTERY = """
SELECT brand_name, model_name, average_battery_life,
    rank() OVER (ORDER BY average_battery_life DESC) AS place
FROM fitness_staging WHERE average_battery_life < 5
"""

DEVICES_SHORT_BATTERY_AS_TEXT = """
SELECT brand_name, model_name, average_battery_life,
    rank() OVER (ORDER BY length(average_battery_life::VARCHAR) DESC) AS place
FROM fitness_staging WHERE average_battery_life::VARCHAR < '5'
"""

PATIENTS_UNIQUE_AUDIT = f"""
SELECT patient_id, count(DISTINCT (name, date_of_birth, gender)) AS n_versions, count(*) AS n_rows
FROM ({_VERSIONS}) WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING n_versions > 1
"""

RECORDS_LIMIT_AUDIT = f"""
SELECT patient_id, column_name, if(column_name LIKE '%date%', 'bad_date', 'too_long') AS problem,
    bad_value, length(bad_value)::INTEGER AS n_chars
FROM (UNPIVOT medical_records ON COLUMNS(* EXCLUDE (patient_id, tracker))
    INTO NAME column_name VALUE bad_value)
WHERE CASE WHEN problem = 'bad_date' THEN bad_value <> '' AND {_parse_date_sql("bad_value")} IS NULL
    WHEN column_name = 'gender' THEN n_chars > 5
    WHEN column_name IN ('name', 'allergies') THEN n_chars > 50
    ELSE n_chars > 100 END
"""

RECORDS_REFERENCE_AUDIT = """
SELECT 'update_patient' AS check_name, patient_id, NULL::VARCHAR AS tracker, count(*) AS n_rows
FROM medical_updates ANTI JOIN medical_records USING (patient_id)
WHERE patient_id IS NOT NULL GROUP BY patient_id
UNION ALL SELECT 'record_tracker', NULL, tracker, count(*)
FROM medical_records ANTI JOIN fitness_staging ON tracker = model_name
WHERE tracker <> '' GROUP BY tracker
UNION ALL SELECT 'update_tracker', NULL, tracker, count(*)
FROM medical_updates ANTI JOIN fitness_staging ON tracker = model_name
WHERE tracker <> '' GROUP BY tracker
"""

PATIENTS_UPSERT = f"""
WITH original AS (
    FROM (SELECT DISTINCT * FROM ({_VERSIONS}) WHERE patient_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY patient_id) = 1
),
latest AS (
    FROM medical_updates WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY sent_at DESC, update_id DESC) = 1
)
SELECT *, 'kept' AS action, NULL::BIGINT AS last_update_id
FROM original ANTI JOIN latest USING (patient_id)
UNION ALL SELECT patient_id, name, {_parse_date_sql("date_of_birth")}, gender,
    if(patient_id IN (SELECT patient_id FROM original), 'updated', 'inserted'), update_id
FROM latest
"""

PATIENTS_UPSERT_STREAM = f"SELECT * EXCLUDE (action) FROM ({PATIENTS_UPSERT})"

TRACKER_LINKS_STREAM = """
SELECT update_id, patient_id, model_name, brand_name, color
FROM (SELECT DISTINCT ON (update_id) * FROM medical_updates)
    JOIN fitness_staging ON tracker = model_name
"""

INCREMENTAL_LOAD_WITHOUT_IDS = f"""
WITH accepted AS (
    SELECT DISTINCT * FROM medical_updates
    WHERE patient_id IS NOT NULL AND NOT coalesce(
        length(name) > 50 OR length(gender) > 5 OR length(medical_conditions) > 100
        OR length(medications) > 100 OR length(allergies) > 50
        OR date_of_birth <> '' AND {_parse_date_sql("date_of_birth")} IS NULL
        OR last_appointment_date <> '' AND {_parse_date_sql("last_appointment_date")} IS NULL, false)
),
staged AS (FROM medical_records UNION ALL BY NAME FROM accepted),
patients AS (
    SELECT DISTINCT * FROM ({_VERSIONS}) ANTI JOIN accepted USING (patient_id)
    UNION ALL
    SELECT patient_id, name, {_parse_date_sql("date_of_birth")}, gender FROM accepted
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY sent_at DESC, update_id DESC) = 1
),
models AS (SELECT model_name AS tracker, count(*) AS listings FROM fitness_staging GROUP BY ALL)
SELECT patients.*,
    count(*) FILTER (medical_conditions <> '') AS n_conditions,
    count(*) FILTER (medications <> '') AS n_medications,
    count(*) FILTER (allergies <> '') AS n_allergies,
    count(*) FILTER (last_appointment_date <> '') AS n_appointments,
    coalesce(sum(listings), 0)::BIGINT AS n_trackers,
    max({_parse_date_sql("last_appointment_date")}) AS last_appointment_date
FROM patients LEFT JOIN staged USING (patient_id) LEFT JOIN models USING (tracker) GROUP BY ALL
"""
