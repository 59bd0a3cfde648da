-- Each row as read and cleaned, with its violations either way.
SELECT raw, clean, @death_errors(clean) AS errors, @death_errors(raw) AS raw_errors
FROM (SELECT raw, @death(raw) AS clean FROM (SELECT @read(COLUMNS(*)) FROM mortality_registry) raw)
