-- An ISO time, in UTC.
CASE WHEN regexp_full_match(@trim($1), '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
        || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?') AND @trim($1) >= '0001'
    THEN try_cast(regexp_replace(@trim($1), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        - coalesce(try_cast(regexp_extract(@trim($1), '\+(\d\d:\d\d)$', 1) || ':00' AS INTERVAL), INTERVAL 0 DAY)
        + coalesce(try_cast(regexp_extract(@trim($1), '-(\d\d:\d\d)$', 1) || ':00' AS INTERVAL), INTERVAL 0 DAY) END
