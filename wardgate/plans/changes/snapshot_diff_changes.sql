SELECT encounter_id,
    CASE WHEN old_row IS NULL THEN 'INSERT' WHEN new_row IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS operation,
    if(operation = 'UPDATE', array_to_string(@differing(), ','), NULL) AS changed_columns,
    @encounter_columns(before), @encounter_columns(after)
FROM (SELECT *, old_row AS before_row, new_row AS after_row FROM extract_pairs)
WHERE old_row IS DISTINCT FROM new_row AND (new_row IS NOT NULL OR NOT listed)
