SELECT source_id, allowed_seconds, count(ended_at) AS delivery_count, max(ended_at) AS last_delivery_at,
    max(gap) AS longest_gap_seconds, count(*) FILTER (gap > allowed_seconds) AS late_gaps,
    delivery_count = 0 OR coalesce(arg_max(gap, ended_at) > allowed_seconds, false) AS stale
FROM (SELECT DISTINCT source_id FROM job_runs)
LEFT JOIN (
    VALUES ('encounter_master', 86400::BIGINT), ('diagnosis_events', 86400), ('mortality_registry', 86400),
        ('lab_results', 3600), ('simulated_vitals_stream', 60)
) frequencies(source_id, allowed_seconds) USING (source_id)
LEFT JOIN (
    SELECT source_id, ended_at, date_diff('microsecond', ended_at,
        lead(ended_at, 1, TIMESTAMP '2026-01-01') OVER (PARTITION BY source_id ORDER BY ended_at)) / 1e6 AS gap
    FROM (SELECT DISTINCT source_id, ended_at FROM job_runs WHERE duration > 0 AND ended_at <= TIMESTAMP '2026-01-01')
) USING (source_id)
GROUP BY source_id, allowed_seconds
