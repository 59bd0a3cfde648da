WITH finals AS (
    SELECT * FROM reading_logs WHERE usable
    QUALIFY log_offset = max(log_offset) OVER (PARTITION BY strategy, record_id)
)
SELECT record_id,
    CASE WHEN w.log_offset IS NULL THEN 'only_trigger' WHEN t.log_offset IS NULL THEN 'only_wal'
        WHEN (t.operation = 'DELETE') != (w.operation = 'DELETE') THEN 'delete_differs'
        WHEN t.operation != 'DELETE' AND t.state IS DISTINCT FROM w.state THEN 'values_differ' END AS finding,
    t.log_offset AS trigger_offset, w.log_offset AS log_position
FROM (SELECT * FROM finals WHERE strategy = 'trigger_cdc') t
    FULL JOIN (SELECT * FROM finals WHERE strategy = 'log_cdc') w USING (record_id)
WHERE finding IS NOT NULL
