-- Text without leading and trailing Unicode white space.
regexp_replace($1, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
