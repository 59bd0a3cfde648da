SELECT dataset_id, cutoff, count(*) FILTER (ingestion_timestamp < cutoff) AS purged_count,
    count(*) - purged_count AS kept_count,
    min(ingestion_timestamp) FILTER ((ingestion_timestamp < cutoff) IS NOT TRUE) AS oldest_kept
FROM (
    SELECT *, TIMESTAMP '2026-02-01' - CASE
        WHEN dataset_id = 'vitals_stream_dataset' THEN INTERVAL 90 DAY
        WHEN dataset_id = 'mortality_dataset' THEN INTERVAL 7 YEAR
        WHEN dataset_id IN ('encounter_dataset', 'diagnosis_dataset', 'lab_results_dataset') THEN INTERVAL 1 YEAR
    END AS cutoff
    FROM archived_envelopes
)
GROUP BY dataset_id, cutoff
