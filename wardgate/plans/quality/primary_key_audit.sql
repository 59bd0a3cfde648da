SELECT source_id, row_key, count(*) AS row_count, count(DISTINCT clean) AS version_count, latest_updated_at,
    CASE WHEN count(DISTINCT clean) = 1 THEN 'resent'
        WHEN count(DISTINCT clean) FILTER (updated_at IS NOT DISTINCT FROM latest_updated_at) > 1 THEN 'conflict'
        ELSE 'versioned' END AS finding
FROM (
    SELECT *, clean ->> key_column AS row_key,
        max(updated_at) OVER (PARTITION BY source_id, clean ->> key_column) AS latest_updated_at
    FROM checked_rows
)
WHERE row_key IS NOT NULL
GROUP BY source_id, row_key, latest_updated_at
HAVING count(*) > 1
