SELECT file_path, line_no, e.line_text IS NULL AS corrupt, event_id, trace_id, source_id, dataset_id,
    schema_version, operation_type, source_timestamp, ingestion_timestamp, record_id
FROM envelope_archive a LEFT JOIN archived_envelopes e USING (file_path, line_no)
WHERE @trim(a.line_text) != ''
