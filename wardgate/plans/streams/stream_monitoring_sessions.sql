SELECT encounter_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
    count(*) AS reading_count, count(*) FILTER (device_status = 'DROPPED') AS dropped_count
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY encounter_id ORDER BY event_timestamp)
        AS session_no
    FROM (
        SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY encounter_id ORDER BY event_timestamp)
            AS pause
        FROM accepted_readings
    )
)
GROUP BY encounter_id, session_no
