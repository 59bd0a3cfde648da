SELECT row_number() OVER (ORDER BY log_offset) - 1 AS event_offset, log_offset AS trigger_offset, operation,
    record_id, changed_at AS trigger_timestamp, @reading_columns(before), @reading_columns(after), quarantined
FROM reading_logs
WHERE strategy = 'trigger_cdc' AND is_valid
