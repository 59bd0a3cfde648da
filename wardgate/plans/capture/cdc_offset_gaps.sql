SELECT 'repeat' AS finding, trigger_offset AS from_offset, trigger_offset AS to_offset, count(*) - 1 AS affected_count
FROM trigger_log GROUP BY trigger_offset HAVING count(*) > 1
UNION ALL
SELECT 'gap', trigger_offset + 1, next_offset - 1, next_offset - trigger_offset - 1
FROM (SELECT trigger_offset, lead(trigger_offset) OVER (ORDER BY trigger_offset) AS next_offset FROM trigger_log)
WHERE next_offset - trigger_offset > 1
