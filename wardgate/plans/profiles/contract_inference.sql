WITH typed AS (
    SELECT source_id, column_name, count(value_text) AS filled, greatest(5, 0.8 * count(value_text)) AS needed,
        CASE WHEN count(@bool(value_text)) >= needed THEN 'bool' WHEN count(@int(value_text)) >= needed THEN 'int'
            WHEN count(@number(value_text)) >= needed THEN 'float'
            WHEN count(@time(value_text)) >= needed THEN 'datetime' ELSE 'str' END AS logical_type,
        100 * (count(*) - count(value_text)) <= count(*) AS is_required
    FROM source_cells GROUP BY source_id, column_name
), codes AS (
    SELECT source_id, column_name, upper(@trim(value_text)) AS code, count(*) AS uses
    FROM source_cells WHERE value_text IS NOT NULL GROUP BY 1, 2, 3
), lists AS (
    SELECT source_id, column_name, string_agg(code, '|' ORDER BY code) AS allowed_values
    FROM codes JOIN typed USING (source_id, column_name)
    WHERE logical_type = 'str' AND 100 * uses >= filled
    GROUP BY source_id, column_name, filled
    HAVING count(*) <= 12 AND 100 * sum(uses) >= 95 * filled
)
SELECT source_id, column_name, logical_type, is_required, allowed_values
FROM typed LEFT JOIN lists USING (source_id, column_name)
