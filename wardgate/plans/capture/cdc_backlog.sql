SELECT job_id, s.strategy, coalesce(last_offset, -1) AS resume_offset, count(log_offset) AS pending_entries,
    min(log_offset) AS next_offset, min(@utc(changed_at)) AS oldest_pending_at
FROM latest_saves s LEFT JOIN (
    SELECT 'trigger_cdc' AS strategy, NULL AS table_name, trigger_offset AS log_offset,
        trigger_timestamp AS changed_at
    FROM trigger_log
    UNION SELECT 'log_cdc', table_name, log_position, committed_at FROM wal_entries
) e ON e.strategy = s.strategy AND coalesce(table_name, source_id) = source_id
    AND log_offset > coalesce(last_offset, -1)
WHERE s.strategy IN ('trigger_cdc', 'log_cdc')
GROUP BY ALL
