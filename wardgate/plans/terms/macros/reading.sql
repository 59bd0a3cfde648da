-- A raw reading, cleaned.
struct_pack(
    event_id := @text($1.event_id), encounter_id := @text($1.encounter_id),
    event_timestamp := @time($1.event_timestamp), heart_rate := @number($1.heart_rate),
    respiratory_rate := @number($1.respiratory_rate), spo2 := @number($1.spo2),
    sbp := @number($1.sbp), dbp := @number($1.dbp),
    signal_quality := nullif(upper(@text($1.signal_quality)), 'EXCELLENT_BAD'),
    device_status := nullif(upper(@text($1.device_status)), 'UNKNOWN_DEVICE_BAD'),
    source_timestamp := @time($1.source_timestamp), last_updated_at := @time($1.last_updated_at))
