SELECT encounter_id, patient_id, expired_flag, coalesce(d.total, 0) AS diagnosis_count,
    coalesce(l.total, 0) AS lab_count, coalesce(r.total, 0) AS reading_count, primary_diag_code,
    mean_heart_rate, min_spo2, last_reading_at, death_datetime
FROM @current(accepted_encounters)
LEFT JOIN (
    SELECT encounter_id, count(*) AS total, first(diag_code ORDER BY diag_sequence, diagnosis_id) AS primary_diag_code
    FROM @current(accepted_diagnoses) GROUP BY 1
) d USING (encounter_id)
LEFT JOIN (SELECT encounter_id, count(*) AS total FROM @current(accepted_labs) GROUP BY 1) l USING (encounter_id)
LEFT JOIN (
    SELECT encounter_id, count(*) AS total, avg(heart_rate) AS mean_heart_rate, min(spo2) AS min_spo2,
        max(event_timestamp) AS last_reading_at
    FROM @current(accepted_readings) GROUP BY 1
) r USING (encounter_id)
LEFT JOIN (
    SELECT encounter_id, min(death_datetime) AS death_datetime FROM @current(accepted_deaths) GROUP BY 1
) USING (encounter_id)
