-- A truth value.
CASE WHEN lower(@trim($1)) IN ('true', 't', 'yes', 'y', '1') THEN true
    WHEN lower(@trim($1)) IN ('false', 'f', 'no', 'n', '0') THEN false END
