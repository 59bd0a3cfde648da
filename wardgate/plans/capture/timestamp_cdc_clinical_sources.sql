WITH judged AS (
    SELECT source_id, updated_at, own_errors = [] AND updated_at IS NOT NULL AS passes
    FROM checked_rows WHERE source_id IN ('diagnosis_events', 'lab_results', 'mortality_registry')
), marks AS (
    SELECT source_id, max(updated_at) FILTER (passes AND updated_at < TIMESTAMP '2025-07-01') AS midyear,
        max(updated_at) FILTER (passes) AS latest
    FROM judged GROUP BY source_id
), runs AS (
    SELECT source_id, unnest([1, 2, 3]) AS run_no, unnest([NULL, midyear, latest]) AS previous_watermark,
        unnest([midyear, latest, latest]) AS new_watermark
    FROM marks
)
SELECT runs.*, count(passes) AS candidate_rows, count(*) FILTER (passes) AS events_emitted,
    count(*) FILTER (NOT passes) AS quarantined
FROM runs LEFT JOIN judged ON judged.source_id = runs.source_id
    AND (run_no > 1 OR updated_at IS NULL OR updated_at < TIMESTAMP '2025-07-01')
    AND (previous_watermark IS NULL OR updated_at > previous_watermark)
GROUP BY ALL
