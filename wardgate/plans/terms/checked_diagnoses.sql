-- Each row as read and cleaned, with its violations either way.
SELECT raw, clean, @diagnosis_errors(clean) AS errors,
    @diagnosis_errors(raw) || @no_number(raw.diag_sequence) AS raw_errors
FROM (SELECT raw, @diagnosis(raw) AS clean FROM (SELECT @read(COLUMNS(*)) FROM diagnosis_events) raw)
