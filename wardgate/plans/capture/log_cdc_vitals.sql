SELECT log_offset AS log_position, txn_id, 'simulated_vitals_stream' AS table_name, operation, record_id,
    @reading_columns(before), @reading_columns(after), quarantined
FROM reading_logs
WHERE strategy = 'log_cdc' AND is_valid
