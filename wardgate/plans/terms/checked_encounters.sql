-- Each row of both extracts as read and cleaned, with its violations either way.
SELECT is_refresh, raw, clean, @encounter_errors(clean) AS errors,
    list_sort(@encounter_errors(raw) || @no_number(raw.age) || @no_number(raw.los_days)
        || if(lower(raw.expired_flag) NOT IN ('true', 'false'), ['expired_flag:type_mismatch'], [])) AS raw_errors
FROM (
    SELECT *, @encounter(raw) AS clean
    FROM (
        SELECT false AS is_refresh, raw FROM (SELECT @read(COLUMNS(*)) FROM encounter_master) raw
        UNION ALL SELECT true, raw FROM (SELECT @read(COLUMNS(*)) FROM encounter_refresh) raw
    )
)
