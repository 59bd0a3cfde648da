-- The absent and unlisted values of a death record, cleaned or as read.
list_sort([name || ':null_required' FOR name IN @nulls($1) IF name != 'doctor']
    || if($1.service NOT IN ('MEDICINE', 'PULMONOLOGY', 'ICU', 'NEPHROLOGY', 'CARDIOLOGY'),
        ['service:invalid_enum'], [])
    || if($1.location NOT IN ('ICU_1', 'ICU_2', 'WARD_A', 'WARD_B', 'WARD_C', 'STEPDOWN_1'),
        ['location:invalid_enum'], []))
