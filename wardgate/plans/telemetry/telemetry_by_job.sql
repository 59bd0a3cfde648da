SELECT job_id, count(*) AS run_count, sum(ingested)::BIGINT AS records_ingested,
    sum(failed)::BIGINT AS records_failed, sum(failed) / nullif(sum(ingested + failed), 0) AS failure_rate,
    count(duration) AS timed_runs,
    coalesce(sum(ingested) FILTER (duration > 0) / sum(duration), 0) AS overall_throughput_rps,
    avg(throughput_rps) AS mean_reported_rps, max(started_at) AS last_started_at
FROM (SELECT *, coalesce(records_ingested, 0) AS ingested, coalesce(records_failed, 0) AS failed FROM job_runs)
GROUP BY job_id
