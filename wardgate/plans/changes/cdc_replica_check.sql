SELECT encounter_id,
    CASE WHEN old_row IS NULL THEN 'not_in_replica' WHEN new_row IS NOT NULL THEN 'values_differ'
        WHEN encounter_id IN (SELECT clean.encounter_id FROM checked_encounters WHERE is_refresh)
        THEN 'quarantined_in_source' ELSE 'not_in_source' END AS finding,
    if(old_row IS NULL OR new_row IS NULL, NULL, array_to_string(@differing(), ',')) AS differing_columns
FROM (SELECT encounter_id, old_row FROM (SELECT * EXCLUDE last_position FROM encounter_replica) old_row)
    FULL JOIN (SELECT encounter_id, new_row FROM @current(accepted_refresh) new_row) USING (encounter_id)
WHERE old_row IS DISTINCT FROM new_row
