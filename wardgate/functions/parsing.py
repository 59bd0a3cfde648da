"""Parse raw strings into typed values. Each parser takes a string column and returns null for invalid input.

Spark's casts are too lenient for a data contract: they accept '3d' as a number and '2025' as a timestamp.
Input must therefore match a strict pattern before it is cast. Regex matching and Unicode trimming dominate
the cost of validation, so each function has a cheaper fast path for the most common input format.
"""

from wardgate.catalog import Field, LogicalType
from wardgate.functions.sql import let, literal, is_in

# Tokens that represent missing values in spreadsheet, database and DataFrame exports.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Accepted boolean tokens, in lowercase.
TRUE_TOKENS = ("true", "t", "yes", "y", "1")
FALSE_TOKENS = ("false", "f", "no", "n", "0")

# Doubles can distinguish consecutive integers only below this magnitude.
INT_LIMIT = 2**53

SQL_TYPES = {
    LogicalType.STR: "string",
    LogicalType.INT: "bigint",
    LogicalType.FLOAT: "double",
    LogicalType.BOOL: "boolean",
    LogicalType.DATETIME: "timestamp",
}

_SPACE = r"\p{IsWhite_Space}"
_PADDING = rf"^{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"
_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_TIME = r"(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6}+)?+(?:[+-]\d\d:\d\d|Z)?+)?+"
_ANCHORED_TIME = rf"^{_TIME}\z"


def is_missing(text: str) -> str:
    return f"({text} IS NULL OR {is_in(text, MISSING_TOKENS)})"


def as_read(text: str) -> str:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return f"IF({is_in(text, MISSING_TOKENS)}, NULL, {text})"


def trimmed(text: str) -> str:
    """Strip leading and trailing whitespace, including tabs and non-breaking spaces."""
    is_trimmed = (
        f"{_starts_between(text, '!', 'z')} AND {_ends_between(text, '!', 'z')}"
    )
    return f"IF({is_trimmed}, {text}, regexp_replace({text}, {literal(_PADDING)}, ''))"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinities with null. They are the only doubles that yield NaN modulo infinity."""
    return f"nanvl({number} % double('Infinity'), NULL)"


def as_number(text: str) -> str:
    """Parse a finite decimal number with an optional sign, decimal point and exponent."""
    # Other formats the cast accepts (hexadecimal, type suffixes, words) fail the first/last character check. Dates
    # are excluded because a failed cast throws internally, which is slower than any regex.
    is_plain = f"{_starts_between(text, '1', '9')} AND {_ends_between(text, '0', '9')} AND NOT contains({text}, '-')"
    return finite_or_null(
        f"try_cast(IF({is_plain}, {text}, {_trim_and_match(text, _NUMBER)}) AS double)"
    )


def is_whole(number: str) -> str:
    return f"({number} % 1 = 0 AND abs({number}) < {literal(float(INT_LIMIT))})"


def as_int(text: str) -> str:
    """Parse an integer in any numeric notation: '54.0' and '6e1' are valid, '54.5' is not."""
    return let(
        "number", as_number(text), f"IF({is_whole('number')}, bigint(number), NULL)"
    )


def as_bool(text: str) -> str:
    """Parse a boolean token, ignoring case."""
    map_entries = [
        f"{literal(token)}, {literal(token in TRUE_TOKENS)}"
        for token in TRUE_TOKENS + FALSE_TOKENS
    ]
    return f"try_element_at(map({', '.join(map_entries)}), lower({trimmed(text)}))"


def as_time(text: str) -> str:
    """Parse an ISO date or timestamp with optional fractional seconds and time zone (UTC by default)."""
    is_timestamp = f"{text} RLIKE {literal(_ANCHORED_TIME)}"
    # The session time zone is UTC, and the cast is twice as fast without a time zone lookup.
    without_utc_offset = f"substring_index({text}, '+00:00', 1)"
    return f"try_to_timestamp(IF({is_timestamp}, {without_utc_offset}, {_trim_and_match(text, _TIME)}))"


PARSERS = {
    LogicalType.BOOL: as_bool,
    LogicalType.INT: as_int,
    LogicalType.FLOAT: as_number,
    LogicalType.DATETIME: as_time,
}


def parsed(text: str, logical_type: LogicalType) -> str:
    """Parse a value as its logical type, leaving string types unchanged."""
    return text if logical_type is LogicalType.STR else PARSERS[logical_type](text)


def cleaned(text: str, field: Field) -> str:
    """Clean a contract column: trim, normalize case, replace placeholder tokens with null and cast to its type."""
    if field.type is LogicalType.STR and (
        codes := [code for code in field.allowed if _is_clean(code, field)]
    ):
        return f"IF({is_in(text, codes)}, {text}, {let('text', text, _clean_fully('text', field))})"
    return _clean_fully(text, field)


def _is_clean(code: str, field: Field) -> bool:
    return code == code.strip().upper() and code not in (
        *MISSING_TOKENS,
        *field.bad_tokens,
    )


def _clean_fully(text: str, field: Field) -> str:
    normalized = f"upper({trimmed(text)})" if field.upper else trimmed(text)
    if field.type is LogicalType.STR:
        value = f"IF({is_in(text, MISSING_TOKENS)}, NULL, {normalized})"
    else:
        value = parsed(text, field.type)
    return (
        f"IF({is_in(normalized, field.bad_tokens)}, NULL, {value})"
        if field.bad_tokens
        else value
    )


def _trim_and_match(text: str, pattern: str) -> str:
    """Return the trimmed string if it matches the pattern, otherwise null.

    The lambda in `let` excludes the projection from whole-stage codegen, which would inline every column's parser
    into one method too large for the JVM to compile. Each parser gets its own method instead.
    """
    padded_pattern = literal(rf"^{_SPACE}*+({pattern}){_SPACE}*+\z")
    return let("text", text, f"get(regexp_extract_all(text, {padded_pattern}, 1), 0)")


def _starts_between(text: str, low: str, high: str) -> str:
    return f"{text} >= '{low}' AND {text} < '{chr(ord(high) + 1)}'"


def _ends_between(text: str, low: str, high: str) -> str:
    last_byte = f"substring(binary({text}), -1)"
    return f"{last_byte} >= X'{ord(low):x}' AND {last_byte} <= X'{ord(high):x}'"
