SELECT event_id, encounter_id, event_timestamp, patient_id, admission_service, location,
    CASE WHEN patient_id IS NULL THEN 'unknown_encounter'
        WHEN event_timestamp < admit_datetime THEN 'before_admission'
        WHEN event_timestamp > discharge_datetime THEN 'after_discharge' ELSE 'in_stay' END AS stay_status
FROM accepted_readings LEFT JOIN @current(accepted_encounters) USING (encounter_id)
