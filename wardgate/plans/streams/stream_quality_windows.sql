SELECT date_trunc('hour', source_timestamp) AS window_start, count(*) AS row_count,
    count(*) FILTER (passes) AS accepted_rows, count(*) FILTER (NOT passes) AS quarantined_rows,
    count(*) FILTER (passes AND signal_quality = 'POOR') AS poor_signal_rows,
    count(*) FILTER (passes AND device_status = 'DROPPED') AS dropped_rows,
    avg(date_diff('microsecond', source_timestamp, last_updated_at) / 1e6) FILTER (passes) AS mean_delay_seconds
FROM (SELECT clean.*, errors = [] AS passes FROM checked_readings)
GROUP BY 1
