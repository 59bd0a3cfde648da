SELECT last_updated_at::DATE AS arrival_day, count(*) AS row_count, count(*) FILTER (lateness > 0) AS late_rows,
    count(*) FILTER (lateness > 3600) AS late_over_hour, count(*) FILTER (lateness > 86400) AS late_over_day,
    max(lateness) AS max_lateness_seconds
FROM (
    SELECT last_updated_at, greatest(0, max(epoch_us(source_timestamp)) OVER (
        ORDER BY epoch_us(last_updated_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - epoch_us(source_timestamp)) / 1e6 AS lateness
    FROM accepted_readings
)
GROUP BY 1
