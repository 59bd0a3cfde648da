SELECT test_name, unit, @unit(test_name) AS expected_unit,
    CASE WHEN test_name IS NULL OR unit IS NULL THEN 'skipped' WHEN expected_unit IS NULL THEN 'unchecked'
        WHEN unit = expected_unit THEN 'valid' ELSE 'invalid' END AS status,
    count(*) AS row_count
FROM (SELECT @read(COLUMNS(*)) FROM lab_results)
GROUP BY test_name, unit
