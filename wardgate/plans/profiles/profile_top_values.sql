SELECT source_id, column_name,
    (row_number() OVER (PARTITION BY source_id, column_name ORDER BY value_count DESC, value_text))::INTEGER
        AS value_rank,
    value_text, value_count, value_count / row_count AS fraction
FROM (
    SELECT source_id, column_name, coalesce(value_text, '<NULL>') AS value_text, count(*) AS value_count
    FROM source_cells GROUP BY 1, 2, 3
) JOIN column_figures USING (source_id, column_name)
WHERE NOT is_numeric
QUALIFY value_rank <= 50
