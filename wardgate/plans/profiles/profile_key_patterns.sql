SELECT source_id, prefix, digit_width, count(*) AS row_count, count(DISTINCT value_text) AS key_count,
    min(value_text) AS min_key, max(value_text) AS max_key,
    prefix IS NOT NULL AND row_number() OVER (
        PARTITION BY source_id ORDER BY prefix IS NULL, count(*) DESC, prefix, digit_width) = 1 AS is_main
FROM (
    SELECT *, nullif(regexp_extract(value_text, '^([A-Za-z_]+)[0-9]+$', 1), '') AS prefix,
        (length(value_text) - length(prefix))::INTEGER AS digit_width
    FROM (SELECT source_id, raw ->> key_column AS value_text FROM checked_rows)
    WHERE value_text IS NOT NULL
)
GROUP BY source_id, prefix, digit_width
