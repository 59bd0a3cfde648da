WITH early AS (SELECT * FROM accepted_readings WHERE last_updated_at < TIMESTAMP '2025-07-01')
SELECT row_number() OVER (ORDER BY run_no, source_timestamp, emitted) - 1 AS event_offset, *
FROM (
    SELECT 1 AS run_no, 'UPDATE' AS operation, * FROM early
    UNION ALL SELECT 2, 'UPDATE', * FROM accepted_readings
    WHERE source_timestamp > ALL (SELECT source_timestamp FROM early)
) emitted
