SELECT p.event_id, p.encounter_id, @time(p.event_timestamp) AS event_timestamp, @number(p.heart_rate) AS heart_rate,
    @number(p.respiratory_rate) AS respiratory_rate, @number(p.spo2) AS spo2, @number(p.sbp) AS sbp,
    @number(p.dbp) AS dbp, p.signal_quality, p.device_status, @time(p.source_timestamp) AS source_timestamp,
    @time(p.last_updated_at) AS last_updated_at, ingestion_timestamp,
    count(*) OVER (PARTITION BY p.event_id) AS envelope_count
FROM (SELECT *, from_json(payload, @reading_image()) AS p FROM archived_envelopes)
WHERE source_id = 'simulated_vitals_stream' AND p.event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY p.event_id ORDER BY ingestion_timestamp DESC NULLS LAST, file_path DESC, line_no DESC) = 1
