SELECT record_id, CASE WHEN NOT existed THEN 'INSERT' WHEN NOT remains THEN 'DELETE' ELSE 'UPDATE' END
        AS net_operation,
    first_offset, last_offset, entry_count, @reading_columns(before), @reading_columns(after)
FROM (
    SELECT record_id, min(log_offset) AS first_offset, max(log_offset) AS last_offset, count(*) AS entry_count,
        first(operation ORDER BY log_offset) IN ('UPDATE', 'DELETE') AS existed,
        last(operation ORDER BY log_offset) != 'DELETE' AS remains,
        if(existed, first(before_row ORDER BY log_offset), NULL) AS before_row,
        if(remains, last(after_row ORDER BY log_offset), NULL) AS after_row
    FROM reading_logs WHERE strategy = 'trigger_cdc' AND is_valid AND record_id IS NOT NULL
    GROUP BY record_id
)
WHERE existed OR remains
