SELECT source_id, encounter_id,
    if(encounter_id IN (SELECT clean.encounter_id FROM checked_encounters WHERE NOT is_refresh),
        'parent_quarantined', 'parent_unknown') AS reason,
    count(*) AS row_count, min(updated_at) AS first_updated_at
FROM (SELECT *, clean ->> 'encounter_id' AS encounter_id FROM checked_rows)
WHERE own_errors = [] AND encounter_id NOT IN (SELECT encounter_id FROM accepted_encounters)
GROUP BY source_id, encounter_id
