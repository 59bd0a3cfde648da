SELECT record_id, log_offset AS last_offset, state.*
FROM reading_logs
WHERE strategy = 'trigger_cdc' AND usable
QUALIFY log_offset = max(log_offset) OVER (PARTITION BY record_id) AND operation != 'DELETE'
