SELECT source_id, schema_version, field_name, count(*) AS envelope_count,
    count(*) - count(payload ->> field_name) AS null_count, count(*) / any_value(total) AS coverage,
    min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen
FROM (
    SELECT *, count(*) OVER (PARTITION BY source_id, schema_version) AS total,
        unnest(list_distinct(json_keys(payload))) AS field_name
    FROM archived_envelopes WHERE json_type(payload) = 'OBJECT'
)
GROUP BY source_id, schema_version, field_name
