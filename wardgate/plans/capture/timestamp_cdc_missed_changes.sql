WITH mark AS (SELECT max(last_updated_at) AS watermark FROM accepted_encounters)
SELECT encounter_id,
    CASE WHEN NOT listed THEN 'deleted'
        WHEN (new_row.last_updated_at <= watermark) IS NOT TRUE THEN NULL
        WHEN old_row IS NULL THEN 'backdated_insert'
        WHEN old_row.last_updated_at != new_row.last_updated_at THEN 'backdated_update'
        WHEN old_row IS DISTINCT FROM new_row THEN 'silent_update' END AS reason,
    old_row.last_updated_at AS old_updated_at, new_row.last_updated_at AS new_updated_at
FROM (SELECT *, (SELECT watermark FROM mark) AS watermark FROM extract_pairs)
WHERE reason IS NOT NULL
