SELECT encounter_id,
    unnest(if(expired_flag AND records = 0, ['no_death_record'], [])
        || if(NOT expired_flag AND records > 0, ['not_flagged'], [])
        || if(expired_flag IS NULL, ['unknown_encounter'], [])
        || if(other_patient, ['patient_differs'], []) || if(records > 1, ['several_records'], [])) AS finding,
    records AS death_record_count
FROM (
    SELECT encounter_id, expired_flag, count(death_record_id) AS records,
        bool_or(e.patient_id != d.patient_id) AS other_patient
    FROM @current(accepted_encounters) e FULL JOIN @current(accepted_deaths) d USING (encounter_id)
    GROUP BY 1, 2
)
