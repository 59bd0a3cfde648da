SELECT event_id, encounter_id, event_timestamp, log_position,
    if(operation = 'DELETE', NULL, state.location) AS location
FROM @current(accepted_readings) ASOF LEFT JOIN (
    SELECT * FROM encounter_log WHERE usable
    QUALIFY log_position = max(log_position) OVER (PARTITION BY record_id, committed_at)
) ON record_id = encounter_id AND event_timestamp >= committed_at
