-- A whole number under 2^53 in size.
[try_cast(n AS BIGINT) FOR n IN [@number($1)] IF n = floor(n) AND abs(n) < 9007199254740992][1]
