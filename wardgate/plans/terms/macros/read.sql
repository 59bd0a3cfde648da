-- Text as read: null for a missing token.
CASE WHEN $1 NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
    '#N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN', '#N/A N/A') THEN $1 END
