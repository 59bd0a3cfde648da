-- Each encounter's current rows in the two extracts, and whether the second lists it at all.
SELECT encounter_id, if(old.encounter_id IS NULL, NULL, old) AS old_row,
    if(new.encounter_id IS NULL, NULL, new) AS new_row,
    coalesce(encounter_id IN (SELECT clean.encounter_id FROM checked_encounters WHERE is_refresh), false) AS listed
FROM @current(accepted_encounters) old FULL JOIN @current(accepted_refresh) new USING (encounter_id)
