-- Each row as read and cleaned, with its violations either way.
SELECT raw, clean, @lab_errors(clean) AS errors,
    list_sort(@lab_errors(raw) || @no_number(raw.result_value)) AS raw_errors
FROM (SELECT raw, @lab(raw) AS clean FROM (SELECT @read(COLUMNS(*)) FROM lab_results) raw)
