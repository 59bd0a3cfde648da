WITH sizes AS (
    SELECT source_id, count(*) AS total, count(*) FILTER (own_errors = []) AS passed FROM checked_rows GROUP BY 1
), jobs AS (
    SELECT unnest(if(source_id = 'simulated_vitals_stream', ['stream', 'timestamp_cdc'], ['initial_load'])) AS phase,
        source_id, total AS records_read, passed AS records_written, total - passed AS records_failed
    FROM sizes
    UNION ALL
    SELECT strategy, 'simulated_vitals_stream', count(log_offset), count(*) FILTER (is_valid),
        count(*) FILTER (quarantined)
    FROM (VALUES ('trigger_cdc'), ('log_cdc')) logs(strategy) LEFT JOIN reading_logs USING (strategy)
    GROUP BY strategy
)
SELECT * FROM jobs
UNION ALL SELECT 'profile', source_id, total, 2 * total, 0 FROM sizes
UNION ALL SELECT 'telemetry', 'all', sum(COLUMNS('records_'))::BIGINT FROM jobs
