WITH points AS (
    SELECT job_id, records_ingested + records_failed AS x, duration AS y FROM job_runs WHERE x + y IS NOT NULL
), fits AS (
    SELECT job_id, count(*) AS run_count, regr_intercept(y, x) AS overhead_seconds,
        regr_slope(y, x) AS seconds_per_record
    FROM points GROUP BY job_id HAVING count(*) >= 10 AND count(DISTINCT x) > 1
)
SELECT job_id, run_count, overhead_seconds, seconds_per_record, rmse_seconds,
    count(*) FILTER (residual > 3 * rmse_seconds + 1e-6) AS slow_runs
FROM (
    SELECT *, y - overhead_seconds - seconds_per_record * x AS residual,
        sqrt(avg(residual * residual) OVER (PARTITION BY job_id)) AS rmse_seconds
    FROM points JOIN fits USING (job_id)
)
GROUP BY ALL
