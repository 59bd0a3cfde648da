-- Holds as long as each folder fits into one file of the target size.
SELECT dataset_id, date_trunc('month', ingestion_timestamp)::DATE AS ingestion_month,
    count(DISTINCT file_path) AS files_before, count(*) AS envelopes_before,
    count(DISTINCT line_text) AS envelopes_after, 1::BIGINT AS files_after
FROM archived_envelopes
GROUP BY 1, 2
