-- The fields of the before or the after image of an encounter.
$1_row.encounter_id AS $1_encounter_id, $1_row.patient_id AS $1_patient_id,
    $1_row.admit_datetime AS $1_admit_datetime, $1_row.discharge_datetime AS $1_discharge_datetime,
    $1_row.age AS $1_age, $1_row.gender AS $1_gender, $1_row.admission_type AS $1_admission_type,
    $1_row.admission_service AS $1_admission_service, $1_row.discharge_disposition AS $1_discharge_disposition,
    $1_row.expired_flag AS $1_expired_flag, $1_row.los_days AS $1_los_days, $1_row.location AS $1_location,
    $1_row.last_updated_at AS $1_last_updated_at
