SELECT strategy, unnest(['steady', 'burst']) AS scenario, * EXCLUDE strategy
FROM (
    SELECT strategy, count(log_offset) AS rows_read, count(*) FILTER (operation = 'INSERT') AS inserts,
        count(*) FILTER (operation = 'UPDATE') AS updates, count(*) FILTER (operation = 'DELETE') AS deletes,
        count(*) FILTER (is_valid) AS events_emitted, count(*) FILTER (quarantined) AS quarantined,
        coalesce(max(log_offset), -1) AS last_offset, NULL::TIMESTAMP AS last_watermark
    FROM (VALUES ('trigger_cdc'), ('log_cdc')) logs(strategy) LEFT JOIN reading_logs USING (strategy)
    GROUP BY strategy
    UNION ALL
    SELECT 'timestamp_cdc', count(*), 0, count(*) FILTER (errors = []), 0, count(*) FILTER (errors = []),
        count(*) FILTER (errors != []), NULL, max(clean.source_timestamp) FILTER (errors = [])
    FROM checked_readings
)
