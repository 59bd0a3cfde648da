-- The entries on readings of both logs, with the cleaned after image as state.
SELECT *, is_valid AND record_id IS NOT NULL AND (operation = 'DELETE' OR passes) AS usable,
    is_valid AND operation IN ('INSERT', 'UPDATE') AND after_row IS NOT NULL AND NOT passes AS quarantined
FROM (
    SELECT *, coalesce(operation IN ('INSERT', 'UPDATE', 'DELETE', 'SNAPSHOT'), false) AS is_valid,
        after_row IS NOT NULL AND @reading_errors(state) = [] AS passes
    FROM (
        SELECT *, @reading(after_row) AS state
        FROM (
            SELECT 'trigger_cdc' AS strategy, trigger_offset AS log_offset, NULL AS txn_id,
                upper(operation) AS operation, record_id, @utc(trigger_timestamp) AS changed_at,
                before_row, after_row
            FROM trigger_log
            UNION
            SELECT 'log_cdc', log_position, txn_id, upper(operation), record_id, @utc(committed_at),
                from_json(@object(old_row), @reading_image()), from_json(@object(new_row), @reading_image())
            FROM wal_entries WHERE table_name = 'simulated_vitals_stream'
        )
    )
)
