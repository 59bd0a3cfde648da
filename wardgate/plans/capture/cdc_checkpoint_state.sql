SELECT job_id, strategy, checkpoint_id, @utc(saved_at) AS saved_at,
    CASE WHEN last_offset IS NULL THEN 'torn' WHEN last_offset = -1 THEN 'reset' ELSE 'ok' END AS status,
    coalesce(last_offset, -1) AS last_offset,
    if(s.last_offset IS NULL, NULL, @time(last_watermark)) AS last_watermark, save_count
FROM latest_saves s
