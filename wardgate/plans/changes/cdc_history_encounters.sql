WITH turning_points AS (
    SELECT *, struct_pack(patient_id := state.patient_id, admission_service := state.admission_service,
        location := state.location, discharge_disposition := state.discharge_disposition) AS tracked
    FROM encounter_log WHERE usable
    WINDOW w AS (PARTITION BY record_id ORDER BY log_position)
    QUALIFY operation = 'DELETE' OR lag(operation, 1, 'DELETE') OVER w = 'DELETE'
        OR tracked IS DISTINCT FROM lag(tracked) OVER w
)
SELECT record_id AS encounter_id, count(*) FILTER (operation != 'DELETE') OVER w AS version_no, tracked.*,
    log_position AS from_position, lead(log_position) OVER w AS to_position,
    committed_at AS valid_from, lead(committed_at) OVER w AS valid_to, to_position IS NULL AS is_current
FROM turning_points
WINDOW w AS (PARTITION BY record_id ORDER BY log_position)
QUALIFY operation != 'DELETE'
