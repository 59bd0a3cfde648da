SELECT row_no, row_no // 10 AS batch_no, clean.event_id, clean.last_updated_at
FROM (
    SELECT clean, row_number() OVER (ORDER BY clean.last_updated_at NULLS LAST, clean.event_id NULLS LAST) - 1
        AS row_no
    FROM checked_readings
)
