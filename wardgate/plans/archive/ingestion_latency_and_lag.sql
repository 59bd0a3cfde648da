WITH timings AS (
    SELECT file_path, count(*) AS timed, avg(stored - sent) / 1e6 AS latency, (max(stored) - max(sent)) / 1e6 AS lag,
        count(*) / nullif((max(stored) - min(stored)) / 1e6, 0) AS throughput
    FROM (SELECT *, epoch_us(source_timestamp) AS sent, epoch_us(ingestion_timestamp) AS stored FROM archived_envelopes)
    WHERE sent IS NOT NULL AND stored IS NOT NULL
    GROUP BY file_path
)
SELECT file_path, (SELECT count(*) FROM archived_envelopes e WHERE e.file_path = f.file_path) AS records_ingested,
    coalesce(timed, 0) AS timed_records, coalesce(latency, 0) AS ingestion_latency_seconds,
    coalesce(lag, 0) AS processing_lag_seconds, coalesce(throughput, 0) AS throughput_rps
FROM (SELECT DISTINCT file_path FROM envelope_archive) f LEFT JOIN timings USING (file_path)
