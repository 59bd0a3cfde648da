SELECT source_id, column_name, count(*) FILTER (given IS NULL) AS missing_count,
    count(*) FILTER (@trim(given) != given) AS trimmed_count,
    count(*) FILTER (upper(given) != given AND column_name IN ('gender', 'admission_type', 'admission_service',
        'discharge_disposition', 'location', 'icd_type', 'service', 'signal_quality', 'device_status'))
        AS recased_count,
    count(given) FILTER (kept IS NULL) AS nulled_count,
    count(given) FILTER (kept IS NULL AND errors = []) AS silent_loss_count
FROM (
    SELECT source_id, errors, column_name, raw ->> column_name AS given, clean ->> column_name AS kept
    FROM (SELECT *, unnest(json_keys(raw)) AS column_name FROM checked_rows WHERE coerces)
)
GROUP BY source_id, column_name
