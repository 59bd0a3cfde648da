WITH runs AS (
    SELECT unnest([1, 2, 3]) AS run_no, unnest([-1, reached, latest]) AS previous_position,
        unnest([reached, latest, latest]) AS new_position
    FROM (
        SELECT coalesce(max(log_position) FILTER (committed_at < TIMESTAMP '2026-01-01'), -1) AS reached,
            coalesce(max(log_position), -1) AS latest
        FROM encounter_log
    )
)
SELECT runs.*, count(log_position) AS entries_read, count(*) FILTER (operation = 'INSERT') AS inserts,
    count(*) FILTER (operation = 'UPDATE') AS updates, count(*) FILTER (operation = 'DELETE') AS deletes,
    count(*) FILTER (is_valid) AS events_emitted,
    count(after_row) FILTER (operation IN ('INSERT', 'UPDATE') AND NOT passes) AS quarantined,
    arg_max(txn_id, log_position) AS last_txn_id
FROM runs LEFT JOIN encounter_log ON log_position > previous_position AND log_position <= new_position
GROUP BY ALL
