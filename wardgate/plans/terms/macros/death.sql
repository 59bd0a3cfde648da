-- A raw death record, cleaned.
struct_pack(
    death_record_id := @text($1.death_record_id), patient_id := @text($1.patient_id),
    encounter_id := @text($1.encounter_id), death_datetime := @time($1.death_datetime),
    cause_of_death := @text($1.cause_of_death), service := upper(@text($1.service)), doctor := @text($1.doctor),
    location := upper(@text($1.location)), last_updated_at := @time($1.last_updated_at))
