SELECT telemetry_file, job_id, source_id, dataset_id, execution_mode, records_ingested, records_failed,
    ingestion_latency_seconds, processing_lag_seconds, throughput_rps, started_at, ended_at,
    duration AS duration_seconds, coalesce(records_ingested / duration, 0) AS measured_rps
FROM job_runs
