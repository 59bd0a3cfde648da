SELECT source_id, column_name, row_count, (count(*) OVER (PARTITION BY source_id))::INTEGER AS column_count,
    (row_count - filled) / row_count AS null_fraction, unique_count,
    if(is_numeric, 'numeric', 'categorical') AS kind, if(is_numeric, COLUMNS('_value$'), NULL)
FROM column_figures
