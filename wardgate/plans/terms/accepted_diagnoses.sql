SELECT clean.* FROM checked_diagnoses WHERE errors = []
