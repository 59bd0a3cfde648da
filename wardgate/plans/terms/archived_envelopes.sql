-- The lines of the archive that are envelopes, with their fields.
SELECT *, @time(source_text) AS source_timestamp, @time(ingestion_text) AS ingestion_timestamp,
    coalesce(payload ->> 'event_id', payload ->> 'lab_result_id', payload ->> 'diagnosis_id',
        payload ->> 'death_record_id', payload ->> 'encounter_id') AS record_id
FROM (
    SELECT file_path, line_no, line_text, body ->> 'event_id' AS event_id, body ->> 'trace_id' AS trace_id,
        body ->> 'source_id' AS source_id, body ->> 'dataset_id' AS dataset_id,
        body ->> 'schema_version' AS schema_version, body ->> 'operation_type' AS operation_type,
        body ->> 'source_timestamp' AS source_text, body ->> 'ingestion_timestamp' AS ingestion_text,
        body -> 'payload' AS payload
    FROM (SELECT *, @object(line_text) AS body FROM envelope_archive)
    WHERE body IS NOT NULL
)
