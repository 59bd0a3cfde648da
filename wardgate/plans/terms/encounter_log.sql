-- The write-ahead log's entries on encounters, with the cleaned after image as state.
SELECT *, is_valid AND record_id IS NOT NULL AND (operation = 'DELETE' OR passes) AS usable
FROM (
    SELECT *, operation IN ('INSERT', 'UPDATE', 'DELETE', 'SNAPSHOT') AS is_valid,
        after_row IS NOT NULL AND @encounter_errors(state) = [] AS passes
    FROM (
        SELECT *, @encounter(after_row) AS state
        FROM (
            SELECT log_position, txn_id, upper(operation) AS operation, record_id,
                @utc(committed_at) AS committed_at,
                from_json(@object(old_row), @encounter_image()) AS before_row,
                from_json(@object(new_row), @encounter_image()) AS after_row
            FROM (SELECT DISTINCT * FROM wal_entries WHERE table_name = 'encounter_master')
        )
    )
)
