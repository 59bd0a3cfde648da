SELECT file_path, line_no,
    CASE WHEN expected_trace_id IS NULL THEN 'unverifiable' WHEN trace_id IS NULL THEN 'missing'
        WHEN trace_id != expected_trace_id THEN 'mismatch' END AS finding,
    trace_id AS stored_trace_id, expected_trace_id
FROM (
    SELECT *, sha256(source_id || '|' || record_id || '|' || coalesce(source_text, ingestion_text)) AS expected_trace_id
    FROM archived_envelopes
)
WHERE finding IS NOT NULL
