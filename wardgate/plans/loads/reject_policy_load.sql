SELECT raw.*, array_to_string(raw_errors, ',') AS errors
FROM checked_encounters
WHERE NOT is_refresh AND raw_errors != []
