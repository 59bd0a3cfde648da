WITH calendar AS (
    SELECT dataset_id,
        unnest(generate_series(min(started_at::DATE), max(started_at::DATE), INTERVAL 1 DAY))::DATE AS run_day
    FROM job_runs GROUP BY dataset_id
), daily AS (
    SELECT c.dataset_id, run_day, count(started_at) AS run_count,
        count(started_at) - count(ended_at) AS unfinished_runs,
        coalesce(sum(records_ingested), 0)::BIGINT AS records_ingested,
        coalesce(sum(records_failed), 0)::BIGINT AS records_failed, max(processing_lag_seconds) AS max_lag_seconds
    FROM calendar c LEFT JOIN job_runs r ON r.dataset_id = c.dataset_id AND started_at::DATE = run_day
    GROUP BY 1, 2
)
SELECT *, (sum(records_ingested) OVER (PARTITION BY dataset_id ORDER BY run_day ROWS 6 PRECEDING))::BIGINT
    AS ingested_7_days
FROM daily
