-- Every value of the five sources, as read.
SELECT source_id, column_name, @read(cell) AS value_text
FROM (
    SELECT 'encounter_master' AS source_id, *
    FROM encounter_master UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'diagnosis_events', *
    FROM diagnosis_events UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'lab_results', *
    FROM lab_results UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'mortality_registry', *
    FROM mortality_registry UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'simulated_vitals_stream', *
    FROM simulated_vitals_stream UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
