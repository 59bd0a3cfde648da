-- Of a table's rows with one key, its first column, the latest; ties go to the greatest values.
(SELECT DISTINCT ON (#1) * FROM $1 ORDER BY last_updated_at DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST)
