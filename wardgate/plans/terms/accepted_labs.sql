SELECT clean.* FROM checked_labs WHERE raw_errors = []
