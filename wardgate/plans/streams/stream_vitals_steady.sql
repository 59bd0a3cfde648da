SELECT sha256('simulated_vitals_stream|' || event_id || '|' || @iso(source_timestamp)) AS trace_id,
    'simulated_vitals_stream' AS source_id, 'vitals_stream_dataset' AS dataset_id, 'v1' AS schema_version,
    'INSERT' AS operation_type, *
FROM accepted_readings
