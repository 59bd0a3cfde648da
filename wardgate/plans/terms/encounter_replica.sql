-- The extract's current rows after the write-ahead log has been applied.
SELECT *, NULL::BIGINT AS last_position
FROM @current(accepted_encounters)
WHERE encounter_id NOT IN (SELECT record_id FROM encounter_log WHERE usable)
UNION ALL
SELECT state.* REPLACE (record_id AS encounter_id), log_position
FROM encounter_log WHERE usable
QUALIFY log_position = max(log_position) OVER (PARTITION BY record_id) AND operation != 'DELETE'
