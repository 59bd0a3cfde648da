SELECT log_offset AS trigger_offset, column_name, record_id, changed_at AS trigger_timestamp,
    @read(old_text) AS old_value, @read(new_text) AS new_value,
    CASE WHEN (to_json(old_row) ->> column_name) IS NULL THEN 'filled'
        WHEN (to_json(new_row) ->> column_name) IS NULL THEN 'cleared' ELSE 'changed' END AS change_kind
FROM (
    SELECT *, to_json(before_row) ->> column_name AS old_text, to_json(after_row) ->> column_name AS new_text
    FROM (
        SELECT *, unnest(@differing()) AS column_name
        FROM (SELECT *, @reading(before_row) AS old_row, state AS new_row FROM reading_logs)
        WHERE strategy = 'trigger_cdc' AND operation = 'UPDATE' AND before_row IS NOT NULL AND after_row IS NOT NULL
    )
)
