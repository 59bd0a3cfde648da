SELECT sha256('lab_results|' || raw.lab_result_id || '|' || coalesce(@iso(sent), '2026-02-01T00:00:00+00:00'))
        AS trace_id,
    'lab_results' AS source_id, 'lab_results_dataset' AS dataset_id, 'v1' AS schema_version,
    'SNAPSHOT' AS operation_type, @iso(sent) AS source_timestamp, raw.* REPLACE (clean.result_value AS result_value)
FROM (SELECT *, coalesce(clean.last_updated_at, clean.result_timestamp) AS sent FROM checked_labs)
WHERE raw_errors = []
