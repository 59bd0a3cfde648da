SELECT encounter_id, diag_sequence, * EXCLUDE (encounter_id, diag_sequence)
FROM (
    SELECT DISTINCT ON (encounter_id, diag_sequence) * FROM accepted_diagnoses
    ORDER BY last_updated_at DESC, COLUMNS(*) DESC NULLS LAST
)
