-- The latest save of each job and strategy, with the number of its saves.
SELECT *, count(*) OVER (PARTITION BY job_id, strategy) AS save_count
FROM cdc_checkpoints
QUALIFY row_number() OVER (PARTITION BY job_id, strategy ORDER BY saved_at DESC, checkpoint_id DESC) = 1
