SELECT column_name, coalesce(code, '<NULL>') AS value_text,
    count(*) FILTER (NOT is_refresh) AS base_count, count(*) FILTER (is_refresh) AS other_count,
    base_count / (SELECT greatest(count(*), 1) FROM encounter_master) AS base_share,
    other_count / (SELECT greatest(count(*), 1) FROM encounter_refresh) AS other_share,
    CASE WHEN base_count = 0 THEN 'new' WHEN other_count = 0 THEN 'gone' ELSE 'both' END AS presence
FROM (SELECT is_refresh, clean.* FROM checked_encounters) UNPIVOT INCLUDE NULLS (
    code FOR column_name IN (gender, admission_type, admission_service, discharge_disposition, location))
GROUP BY 1, 2
