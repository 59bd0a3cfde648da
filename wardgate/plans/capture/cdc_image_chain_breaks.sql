SELECT log_position, table_name, record_id, operation, previous.log_position AS previous_position,
    CASE WHEN previous.operation = 'DELETE' AND operation IN ('UPDATE', 'DELETE') THEN 'change_after_delete'
        WHEN previous.operation != 'DELETE' AND operation = 'INSERT' THEN 'insert_over_live'
        WHEN operation = 'UPDATE' AND previous.new_state IS NOT NULL AND differing != [] THEN 'image_mismatch'
    END AS finding,
    if(finding = 'image_mismatch', array_to_string(differing, ','), NULL) AS differing_columns
FROM (
    SELECT *, [name FOR name IN json_keys(old_state)
        IF (old_state ->> name) IS DISTINCT FROM (previous.new_state ->> name)] AS differing
    FROM (
        SELECT *, lag(struct_pack(log_position, operation, new_state))
            OVER (PARTITION BY table_name, record_id ORDER BY log_position) AS previous
        FROM (
            SELECT log_position, 'encounter_master' AS table_name, record_id, operation, is_valid,
                if(before_row IS NULL, NULL, to_json(@encounter(before_row))) AS old_state,
                if(after_row IS NULL, NULL, to_json(state)) AS new_state
            FROM encounter_log
            UNION ALL
            SELECT log_offset, 'simulated_vitals_stream', record_id, operation, is_valid,
                if(before_row IS NULL, NULL, to_json(@reading(before_row))), if(after_row IS NULL, NULL, to_json(state))
            FROM reading_logs WHERE strategy = 'log_cdc'
        )
        WHERE is_valid AND record_id IS NOT NULL
    )
)
WHERE finding IS NOT NULL
