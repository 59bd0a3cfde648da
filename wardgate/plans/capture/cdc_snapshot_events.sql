SELECT row_number() OVER (ORDER BY operation, encounter_id) - 1 AS event_offset, operation, encounter_id,
    @encounter_columns(before), @encounter_columns(after)
FROM (
    SELECT 'DELETE' AS operation, encounter_id, old_row AS before_row, NULL AS after_row
    FROM extract_pairs WHERE old_row IS NOT NULL
    UNION ALL SELECT 'SNAPSHOT', encounter_id, NULL, new_row FROM extract_pairs WHERE new_row IS NOT NULL
)
