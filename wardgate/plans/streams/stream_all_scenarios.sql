SELECT run_no, kind || '_stream' AS scenario, 'job_stream_vitals_' || kind AS job_id,
    count(errors) AS records_total_input, count(*) FILTER (errors = []) AS records_ingested,
    count(*) FILTER (errors != []) AS records_failed,
    (sum(records_ingested) OVER so_far)::BIGINT AS stored_envelopes,
    (sum(records_failed) OVER so_far)::BIGINT AS stored_quarantined
FROM (VALUES (1, 'steady'), (2, 'burst'), (3, 'steady'), (4, 'burst')) runs(run_no, kind)
LEFT JOIN (
    SELECT errors, unnest([if(clean.last_updated_at < TIMESTAMP '2025-07-01', 1, 3), 2]) AS run_no FROM checked_readings
) USING (run_no)
GROUP BY run_no, kind
WINDOW so_far AS (PARTITION BY kind ORDER BY run_no)
