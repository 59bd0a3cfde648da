SELECT sha256('mortality_registry|' || death_record_id || '|' || @iso(last_updated_at)) AS trace_id,
    'mortality_registry' AS source_id, 'mortality_dataset' AS dataset_id, 'v1' AS schema_version,
    'SNAPSHOT' AS operation_type, @iso(last_updated_at) AS source_timestamp, *
FROM accepted_deaths
