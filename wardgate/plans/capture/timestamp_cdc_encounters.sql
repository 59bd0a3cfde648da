SELECT row_number() OVER (
        ORDER BY run_no, last_updated_at, encounter_id, patient_id, admit_datetime, discharge_datetime NULLS FIRST,
            age, gender, admission_type NULLS FIRST, admission_service NULLS FIRST,
            discharge_disposition NULLS FIRST, expired_flag, los_days NULLS FIRST, location NULLS FIRST
    ) - 1 AS event_offset, *
FROM (
    SELECT 1 AS run_no, 'UPDATE' AS operation, * FROM accepted_encounters
    UNION ALL SELECT 2, 'UPDATE', * FROM accepted_refresh
    WHERE last_updated_at > ALL (SELECT last_updated_at FROM accepted_encounters)
)
