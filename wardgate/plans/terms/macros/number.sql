-- A finite decimal number.
CASE WHEN regexp_full_match(@trim($1), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(try_cast(@trim($1) AS DOUBLE)) THEN try_cast(@trim($1) AS DOUBLE) END
