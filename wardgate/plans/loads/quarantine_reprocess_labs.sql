SELECT clean.*, array_to_string(raw_errors, ',') AS first_errors,
    if(errors = [], NULL, array_to_string(errors, ',')) AS remaining_errors,
    if(errors = [], 'released', 'held') AS outcome
FROM checked_labs
WHERE raw_errors != []
