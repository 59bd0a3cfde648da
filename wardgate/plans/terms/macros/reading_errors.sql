-- The absent and unlisted values of a reading, cleaned or as read.
list_sort([name || ':null_required' FOR name IN @nulls($1)]
    || if($1.signal_quality NOT IN ('GOOD', 'FAIR', 'POOR'), ['signal_quality:invalid_enum'], [])
    || if($1.device_status NOT IN ('ACTIVE', 'DELAYED', 'DROPPED'), ['device_status:invalid_enum'], []))
