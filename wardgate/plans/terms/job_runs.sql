-- Telemetry with only finite metrics, and the seconds of the runs that are timed.
SELECT * EXCLUDE (ingestion_latency_seconds, processing_lag_seconds, throughput_rps)
        REPLACE (@utc(started_at) AS started_at, @utc(ended_at) AS ended_at),
    if(isfinite(ingestion_latency_seconds), ingestion_latency_seconds, NULL) AS ingestion_latency_seconds,
    if(isfinite(processing_lag_seconds), processing_lag_seconds, NULL) AS processing_lag_seconds,
    if(isfinite(throughput_rps), throughput_rps, NULL) AS throughput_rps,
    if(ended_at > started_at, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6, NULL) AS duration
FROM job_telemetry
