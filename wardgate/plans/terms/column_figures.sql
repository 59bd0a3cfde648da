-- Counts and numeric statistics of every source column.
SELECT source_id, column_name, count(*) AS row_count, count(value_text) AS filled,
    count(DISTINCT value_text) AS unique_count,
    count(number) >= greatest(5, floor(0.8 * count(value_text))) AS is_numeric,
    avg(number) AS mean_value, stddev_pop(number) AS std_value, min(number) AS min_value, max(number) AS max_value
FROM (SELECT *, @number(value_text) AS number FROM source_cells)
GROUP BY source_id, column_name
