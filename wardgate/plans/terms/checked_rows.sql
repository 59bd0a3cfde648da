-- The rows of all five sources as JSON, with their violations under the source's own policy.
SELECT *, if(coerces, errors, raw_errors) AS own_errors, json_keys(raw)[1] AS key_column
FROM (
    SELECT 'encounter_master' AS source_id, 'encounter_dataset' AS dataset_id, true AS coerces,
        to_json(raw) AS raw, to_json(clean) AS clean, errors, raw_errors, clean.last_updated_at AS updated_at
    FROM checked_encounters WHERE NOT is_refresh
    UNION ALL SELECT 'diagnosis_events', 'diagnosis_dataset', true,
        to_json(raw), to_json(clean), errors, raw_errors, clean.last_updated_at FROM checked_diagnoses
    UNION ALL SELECT 'lab_results', 'lab_results_dataset', false,
        to_json(raw), to_json(clean), errors, raw_errors, clean.last_updated_at FROM checked_labs
    UNION ALL SELECT 'mortality_registry', 'mortality_dataset', true,
        to_json(raw), to_json(clean), errors, raw_errors, clean.last_updated_at FROM checked_deaths
    UNION ALL SELECT 'simulated_vitals_stream', 'vitals_stream_dataset', true,
        to_json(raw), to_json(clean), errors, raw_errors, clean.last_updated_at FROM checked_readings
)
