SELECT source_id, record_id, @iso(sent) AS source_timestamp,
    sha256(source_id || '|' || record_id || '|' || coalesce(@iso(sent), '2026-02-01T00:00:00+00:00')) AS trace_id
FROM (
    SELECT source_id,
        list_any_value([raw ->> name FOR name IN
            ['event_id', 'lab_result_id', 'diagnosis_id', 'death_record_id', 'encounter_id']]) AS record_id,
        list_any_value([@time(cell) FOR cell IN [raw ->> name FOR name IN
            ['source_timestamp', 'event_timestamp', 'last_updated_at', 'result_timestamp', 'admit_datetime']]]) AS sent
    FROM checked_rows
)
