-- The absent values and wrong units of a lab row, cleaned or as read.
list_sort([name || ':null_required' FOR name IN @nulls($1) IF name NOT IN ('normal_range', 'result_comment')]
    || if($1.unit != @unit($1.test_name), ['unit:invalid_unit'], []))
