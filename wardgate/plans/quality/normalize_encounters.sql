SELECT clean.*, len(errors)::INTEGER AS error_count, if(errors = [], 'accepted', 'quarantined') AS route
FROM checked_encounters
WHERE NOT is_refresh
