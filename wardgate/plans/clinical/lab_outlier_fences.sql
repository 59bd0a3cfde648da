WITH results AS @current(accepted_labs), quartiles AS (
    SELECT test_name, unit, list_sort(list(result_value))[(count(*) + 3) // 4] AS q1,
        list_sort(list(result_value))[(3 * count(*) + 3) // 4] AS q3
    FROM results GROUP BY test_name, unit HAVING count(*) >= 10
)
SELECT lab_result_id, test_name, unit, result_value, q1 - 3 * (q3 - q1) AS low_fence,
    q3 + 3 * (q3 - q1) AS high_fence, if(result_value < low_fence, 'low', 'high') AS side
FROM results JOIN quartiles USING (test_name, unit)
WHERE low_fence - result_value > 1e-9 OR result_value - high_fence > 1e-9
