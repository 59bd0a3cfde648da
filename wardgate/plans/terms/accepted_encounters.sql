SELECT clean.* FROM checked_encounters WHERE NOT is_refresh AND errors = []
