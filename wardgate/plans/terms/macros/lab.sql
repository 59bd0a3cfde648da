-- A raw lab row, cleaned.
struct_pack(
    lab_result_id := @text($1.lab_result_id), encounter_id := @text($1.encounter_id),
    patient_id := @text($1.patient_id), result_timestamp := @time($1.result_timestamp),
    test_name := @text($1.test_name), result_value := @number($1.result_value), unit := @text($1.unit),
    normal_range := @text($1.normal_range), result_comment := @text($1.result_comment),
    last_updated_at := @time($1.last_updated_at))
