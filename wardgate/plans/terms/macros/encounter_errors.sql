-- The absent and unlisted values of an encounter row, cleaned or as read.
list_sort([name || ':null_required' FOR name IN @nulls($1) IF name IN (
        'encounter_id', 'patient_id', 'admit_datetime', 'age', 'gender', 'expired_flag', 'last_updated_at')]
    || if($1.gender NOT IN ('M', 'F', 'UNKNOWN', 'OTHER'), ['gender:invalid_enum'], [])
    || if($1.admission_type NOT IN ('EMERGENCY', 'URGENT', 'ELECTIVE'), ['admission_type:invalid_enum'], [])
    || if($1.discharge_disposition NOT IN ('HOME', 'TRANSFER', 'REHAB', 'LAMA', 'EXPIRED'),
        ['discharge_disposition:invalid_enum'], [])
    || if($1.location NOT IN ('ICU_1', 'ICU_2', 'WARD_A', 'WARD_B', 'WARD_C', 'STEPDOWN_1'),
        ['location:invalid_enum'], []))
