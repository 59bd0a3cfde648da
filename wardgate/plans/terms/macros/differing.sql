-- The columns in which old_row and new_row differ.
[name FOR name IN json_keys(to_json(old_row))
    IF (to_json(old_row) ->> name) IS DISTINCT FROM (to_json(new_row) ->> name)]
