-- A text as JSON, if it is one complete object.
CASE WHEN json_valid($1) AND regexp_matches($1, '^\s*\{') THEN try_cast($1 AS JSON) END
