SELECT row_number() OVER (ORDER BY clean.last_updated_at NULLS LAST, raw) - 1 AS row_no, raw.*
FROM checked_readings
QUALIFY row_no < 5000
