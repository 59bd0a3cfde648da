SELECT count(*) AS job_count, coalesce(sum(records_ingested), 0)::BIGINT AS total_records_ingested,
    coalesce(sum(records_failed), 0)::BIGINT AS total_records_failed,
    coalesce(sum(ingestion_latency_seconds) / count(*), 0) AS avg_ingestion_latency_seconds,
    coalesce(sum(processing_lag_seconds) / count(*), 0) AS avg_processing_lag_seconds,
    coalesce(sum(throughput_rps) / count(*), 0) AS avg_throughput_rps,
    first(job_id ORDER BY ingestion_latency_seconds DESC, telemetry_file)
        FILTER (ingestion_latency_seconds IS NOT NULL) AS max_latency_job,
    max(ingestion_latency_seconds) AS max_latency_seconds,
    first(job_id ORDER BY records_failed DESC, telemetry_file) FILTER (records_failed IS NOT NULL) AS max_failure_job,
    max(records_failed) AS max_failure_records
FROM job_runs
