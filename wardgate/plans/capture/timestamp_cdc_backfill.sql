WITH RECURSIVE runs(run_date, previous_watermark, new_watermark) AS (
    SELECT DATE '2024-01-01', NULL::TIMESTAMP, NULL::TIMESTAMP
    UNION ALL
    SELECT (run_date + INTERVAL 1 MONTH)::DATE, new_watermark, coalesce((
        SELECT max(source_timestamp) FROM accepted_readings
        WHERE last_updated_at < run_date + INTERVAL 1 MONTH AND (source_timestamp > new_watermark) IS NOT FALSE
    ), new_watermark)
    FROM runs WHERE run_date < DATE '2026-02-01'
)
SELECT run_date, count(event_id) AS arrived_rows,
    count(event_id) FILTER ((source_timestamp > previous_watermark) IS NOT FALSE) AS events_emitted,
    count(event_id) FILTER (source_timestamp <= previous_watermark) AS missed_rows, previous_watermark, new_watermark
FROM runs LEFT JOIN accepted_readings ON last_updated_at < run_date
    AND (run_date = DATE '2024-02-01' OR last_updated_at >= run_date - INTERVAL 1 MONTH)
WHERE run_date >= DATE '2024-02-01'
GROUP BY ALL
