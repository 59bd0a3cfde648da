-- The absent and unlisted values of a diagnosis row, cleaned or as read.
list_sort([name || ':null_required' FOR name IN @nulls($1)]
    || if($1.icd_type != 'ICD10', ['icd_type:invalid_enum'], []))
