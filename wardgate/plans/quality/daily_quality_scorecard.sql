WITH daily AS (
    SELECT source_id, updated_at::DATE AS update_day, count(*) AS row_count,
        count(*) FILTER (own_errors != []) AS quarantined_rows
    FROM checked_rows GROUP BY 1, 2
), worst AS (
    SELECT source_id, updated_at::DATE AS update_day, split_part(label, ':', 1) AS worst_column
    FROM checked_rows, unnest(own_errors) e(label)
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY source_id, update_day ORDER BY count(*) DESC, worst_column) = 1
)
SELECT d.*, quarantined_rows / row_count AS failure_rate,
    (SELECT sum(quarantined_rows) / sum(row_count) FROM daily p
     WHERE p.source_id = d.source_id AND d.update_day - p.update_day BETWEEN 1 AND 7) AS prior_week_rate,
    worst_column
FROM daily d LEFT JOIN worst w ON w.source_id = d.source_id AND w.update_day IS NOT DISTINCT FROM d.update_day
