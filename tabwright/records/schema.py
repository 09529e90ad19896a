"""Schemas of the staging tables and the seven related tables they are normalized into."""

RECORD_SCHEMA = (
    "patient_id BIGINT, name STRING, date_of_birth STRING, gender STRING,"
    " medical_conditions STRING, medications STRING, allergies STRING,"
    " last_appointment_date STRING, tracker STRING"
)

UPDATE_SCHEMA = f"update_id BIGINT, sent_at TIMESTAMP_NTZ, {RECORD_SCHEMA}"

# Column headers of a catalog source file and their declared types.
_CATALOG_FILE_TYPES = {
    "Brand Name": "STRING",
    "Device Type": "STRING",
    "Model Name": "STRING",
    "Color": "STRING",
    "Selling Price": "DECIMAL(10,2)",
    "Original Price": "DECIMAL(10,2)",
    "Display": "STRING",
    "Rating": "DECIMAL(3,1)",
    "Strap Material": "STRING",
    "Average Battery Life": "INT",
    "Reviews": "INT",
}
CATALOG_FILE_SCHEMA = ", ".join(
    f"`{name}` {dtype}" for name, dtype in _CATALOG_FILE_TYPES.items()
)
CATALOG_COLUMNS = {name: name.lower().replace(" ", "_") for name in _CATALOG_FILE_TYPES}
LISTING_SCHEMA = ", ".join(
    f"{CATALOG_COLUMNS[name]} {dtype}" for name, dtype in _CATALOG_FILE_TYPES.items()
)

PATIENT_DETAILS = ("name", "date_of_birth", "gender")

TABLE_SCHEMAS = {
    "patients": "id BIGINT, patient_id BIGINT, name STRING, date_of_birth DATE, gender STRING",
    "medical_conditions": "id BIGINT, patient_id BIGINT, medical_condition STRING",
    "medications": "id BIGINT, patient_id BIGINT, medications STRING",
    "allergies": "id BIGINT, patient_id BIGINT, allergies STRING",
    "appointments": "id BIGINT, patient_id BIGINT, last_appointment_date DATE",
    "fitness_records": f"id BIGINT, {LISTING_SCHEMA}",
    "trackers": "id BIGINT, patient_id BIGINT, fitness_record_id BIGINT",
}

# Maps each detail table to (source column in staging, target column in the table).
DETAIL_TABLES = {
    "medical_conditions": ("medical_conditions", "medical_condition"),
    "medications": ("medications", "medications"),
    "allergies": ("allergies", "allergies"),
    "appointments": ("last_appointment_date", "last_appointment_date"),
}

# Type constraints that the normalized tables declare for a record's staging columns.
RECORD_LIMITS = {
    "name": "VARCHAR(50)",
    "date_of_birth": "DATE",
    "gender": "VARCHAR(5)",
    "medical_conditions": "VARCHAR(100)",
    "medications": "VARCHAR(100)",
    "allergies": "VARCHAR(50)",
    "last_appointment_date": "DATE",
}

# Type constraints for a listing's string columns.
LISTING_LIMITS = {
    "brand_name": "VARCHAR(25)",
    "device_type": "VARCHAR(50)",
    "model_name": "VARCHAR(100)",
    "color": "VARCHAR(50)",
    "display": "VARCHAR(75)",
    "strap_material": "VARCHAR(100)",
}
