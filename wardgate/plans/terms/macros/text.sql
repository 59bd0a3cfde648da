-- Cleaned text.
CASE WHEN @read($1) IS NOT NULL THEN @trim($1) END
