-- The JSON structure of an encounter's image.
'{"encounter_id": "TEXT", "patient_id": "TEXT", "admit_datetime": "TEXT", "discharge_datetime": "TEXT",
    "age": "TEXT", "gender": "TEXT", "admission_type": "TEXT", "admission_service": "TEXT",
    "discharge_disposition": "TEXT", "expired_flag": "TEXT", "los_days": "TEXT", "location": "TEXT",
    "last_updated_at": "TEXT"}'
