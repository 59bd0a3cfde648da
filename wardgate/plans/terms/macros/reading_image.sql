-- The JSON structure of a reading's image.
'{"event_id": "TEXT", "encounter_id": "TEXT", "event_timestamp": "TEXT", "heart_rate": "TEXT",
    "respiratory_rate": "TEXT", "spo2": "TEXT", "sbp": "TEXT", "dbp": "TEXT", "signal_quality": "TEXT",
    "device_status": "TEXT", "source_timestamp": "TEXT", "last_updated_at": "TEXT"}'
