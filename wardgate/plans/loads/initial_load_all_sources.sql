SELECT source_id, dataset_id, count(*) AS records_total_input,
    count(*) FILTER (own_errors = []) AS records_ingested,
    count(*) FILTER (own_errors != []) AS records_quarantined, 0::BIGINT AS records_rejected,
    sum(len(own_errors))::BIGINT AS error_count,
    coalesce(avg(delay) FILTER (own_errors = []), 0) AS ingestion_latency_seconds,
    coalesce(min(delay) FILTER (own_errors = []), 0) AS processing_lag_seconds
FROM (SELECT *, date_diff('microsecond', updated_at, TIMESTAMP '2026-02-01') / 1e6 AS delay FROM checked_rows)
WHERE source_id != 'simulated_vitals_stream'
GROUP BY source_id, dataset_id
