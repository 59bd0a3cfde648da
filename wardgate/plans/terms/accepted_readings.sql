SELECT clean.* FROM checked_readings WHERE errors = []
