SELECT clean.* FROM checked_deaths WHERE errors = []
