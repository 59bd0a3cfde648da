SELECT log_name, entry_offset,
    unnest(if(upper(operation) IN ('INSERT', 'UPDATE', 'DELETE', 'SNAPSHOT'),
        if(record_id IS NULL, ['no_record_id'], [])
            || if(lacks_after AND upper(operation) != 'DELETE', ['no_after_image'], [])
            || if(lacks_before AND upper(operation) IN ('UPDATE', 'DELETE'), ['no_before_image'], []),
        ['invalid_operation'])) AS defect,
    operation, record_id
FROM (
    SELECT 'trigger_log' AS log_name, trigger_offset AS entry_offset, operation, record_id,
        before_row IS NULL AS lacks_before, after_row IS NULL AS lacks_after
    FROM trigger_log
    UNION SELECT 'wal_entries', log_position, operation, record_id,
        @object(old_row) IS NULL, @object(new_row) IS NULL
    FROM wal_entries
)
