SELECT sha256('diagnosis_events|' || diagnosis_id || '|' || @iso(last_updated_at)) AS trace_id,
    'diagnosis_events' AS source_id, 'diagnosis_dataset' AS dataset_id, 'v1' AS schema_version,
    'SNAPSHOT' AS operation_type, @iso(last_updated_at) AS source_timestamp, *
FROM accepted_diagnoses
