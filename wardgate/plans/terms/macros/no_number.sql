-- The violation, if any, of a numeric column as read.
if($1 IS NOT NULL AND @number($1) IS NULL, [split_part('$1', '.', -1) || ':type_mismatch'], [])
