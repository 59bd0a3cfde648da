-- The names of a row's columns that are null.
[name FOR name IN json_keys(to_json($1)) IF (to_json($1) ->> name) IS NULL]
