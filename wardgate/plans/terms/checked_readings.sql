-- Each row as read and cleaned, with its violations either way.
SELECT raw, clean, @reading_errors(clean) AS errors,
    @reading_errors(raw) || @no_number(raw.heart_rate) || @no_number(raw.respiratory_rate)
        || @no_number(raw.spo2) || @no_number(raw.sbp) || @no_number(raw.dbp) AS raw_errors
FROM (SELECT raw, @reading(raw) AS clean FROM (SELECT @read(COLUMNS(*)) FROM simulated_vitals_stream) raw)
