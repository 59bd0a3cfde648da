-- Whether the before or the after image of a reading exists, and its fields.
$1_row IS NOT NULL AS has_$1, $1_row.event_id AS $1_event_id, $1_row.encounter_id AS $1_encounter_id,
    $1_row.event_timestamp AS $1_event_timestamp, $1_row.heart_rate AS $1_heart_rate,
    $1_row.respiratory_rate AS $1_respiratory_rate, $1_row.spo2 AS $1_spo2, $1_row.sbp AS $1_sbp,
    $1_row.dbp AS $1_dbp, $1_row.signal_quality AS $1_signal_quality, $1_row.device_status AS $1_device_status,
    $1_row.source_timestamp AS $1_source_timestamp, $1_row.last_updated_at AS $1_last_updated_at
