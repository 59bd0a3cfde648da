-- A raw encounter row, cleaned.
struct_pack(
    encounter_id := @text($1.encounter_id), patient_id := @text($1.patient_id),
    admit_datetime := @time($1.admit_datetime), discharge_datetime := @time($1.discharge_datetime),
    age := @int($1.age), gender := upper(@text($1.gender)),
    admission_type := nullif(upper(@text($1.admission_type)), 'EMERGNCY_BAD'),
    admission_service := upper(@text($1.admission_service)),
    discharge_disposition := upper(@text($1.discharge_disposition)),
    expired_flag := @bool($1.expired_flag), los_days := @number($1.los_days),
    location := upper(@text($1.location)), last_updated_at := @time($1.last_updated_at))
