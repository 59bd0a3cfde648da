SELECT 'burst_stream' AS scenario, count(*) AS records_total_input, count(*) FILTER (errors = []) AS records_ingested,
    count(*) FILTER (errors != []) AS records_quarantined, records_quarantined AS records_failed,
    coalesce(avg(delay) FILTER (errors = []), 0) AS ingestion_latency_seconds,
    coalesce(min(delay) FILTER (errors = []), 0) AS processing_lag_seconds
FROM (
    SELECT errors, date_diff('microsecond', clean.source_timestamp, TIMESTAMP '2026-02-01') / 1e6 AS delay
    FROM checked_readings
)
