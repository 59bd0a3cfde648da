SELECT raw.*, array_to_string(raw_errors, ',') AS errors FROM checked_labs WHERE raw_errors != []
