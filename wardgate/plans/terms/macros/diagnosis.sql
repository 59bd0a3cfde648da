-- A raw diagnosis row, cleaned.
struct_pack(
    diagnosis_id := @text($1.diagnosis_id), encounter_id := @text($1.encounter_id),
    diag_sequence := @int($1.diag_sequence), diag_code := @text($1.diag_code), diag_text := @text($1.diag_text),
    icd_type := nullif(upper(@text($1.icd_type)), 'ICD11_BAD'),
    coding_timestamp := @time($1.coding_timestamp), last_updated_at := @time($1.last_updated_at))
