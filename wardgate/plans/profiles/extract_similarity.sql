WITH numbers AS (
    SELECT topic, is_base, @number(cell) AS x
    FROM (SELECT true AS is_base, * FROM encounter_master UNION ALL SELECT false, * FROM encounter_refresh)
        UNPIVOT (cell FOR topic IN (COLUMNS(* EXCLUDE is_base)))
    WHERE x IS NOT NULL
)
SELECT topic AS column_name, (SELECT count(*) FROM encounter_master) AS base_rows,
    (SELECT count(*) FROM encounter_refresh) AS other_rows, base_numbers, other_numbers, kl_divergence
FROM @divergence(numbers)
