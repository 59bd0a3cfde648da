SELECT sha256('encounter_master|' || encounter_id || '|' || @iso(last_updated_at)) AS trace_id,
    'encounter_master' AS source_id, 'encounter_dataset' AS dataset_id, 'v1' AS schema_version,
    'SNAPSHOT' AS operation_type, @iso(last_updated_at) AS source_timestamp, *
FROM accepted_encounters
