SELECT as_of::DATE AS as_of, state.location, count(*) AS encounter_count,
    count(*) - count(state.discharge_datetime) AS open_count, count(DISTINCT state.patient_id) AS patient_count
FROM (
    SELECT *
    FROM generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2026-02-01', INTERVAL 1 MONTH) cutoffs(as_of)
        JOIN encounter_log ON usable AND committed_at < as_of
    QUALIFY log_position = max(log_position) OVER (PARTITION BY as_of, record_id)
)
WHERE operation != 'DELETE'
GROUP BY 1, 2
