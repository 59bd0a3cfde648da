SELECT clean.* FROM checked_encounters WHERE is_refresh AND errors = []
