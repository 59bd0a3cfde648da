"""Parse CSV content stored in a string column.

Fields are delimited by commas and records by LF or CRLF. A quoted field may contain commas, line breaks and
doubled quotes; backslash is not an escape character. All regex quantifiers are possessive, so matching
cannot overflow the stack on long fields.
"""

import re
from collections.abc import Iterable, Iterator

from wardgate.functions.sql import literal

_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\A\x{{FEFF}}|\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_ENDS_IN_QUOTES = re.compile(
    rb'(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+'
)


def csv_records(content: str) -> str:
    """Split file content into records, header first, skipping empty lines and the byte order mark."""
    return f"regexp_extract_all({content}, {literal(_RECORD)}, 0)"


def csv_fields(record: str) -> str:
    """Split a record into unquoted, unescaped field values."""
    fields = f"regexp_extract_all(concat({record}, ','), {literal(f'({_FIELD}),')}, 1)"
    is_quoted = """startswith(field, '"') AND endswith(field, '"')"""
    unquoted = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    return f"transform({fields}, field -> IF({is_quoted}, {unquoted}, field))"


def csv_header(content: str) -> str:
    """Return the column names from the first record, or an empty array for an empty file."""
    return f"coalesce({csv_fields(f'regexp_substr({content}, {literal(_RECORD)})')}, array())"


def split_csv_chunks(
    lines: Iterable[bytes], chunk_size: int
) -> Iterator[tuple[int, bytes]]:
    """Split a file, given as LF-stripped lines, into chunks of about `chunk_size` bytes at record boundaries.

    Yields (record offset, chunk) pairs. Each chunk starts with the header; the offset counts preceding data records.
    """
    records = _iter_complete_records(lines)
    header = next(records, b"")
    buffer = bytearray()
    record_offset = 0
    for index, record in enumerate(records):
        if len(buffer) >= chunk_size:
            yield record_offset, header + buffer
            buffer, record_offset = bytearray(), index
        buffer += record
    yield record_offset, header + buffer


def _iter_complete_records(lines: Iterable[bytes]) -> Iterator[bytes]:
    buffer = []
    for line in lines:
        if buffer or line not in (b"", b"\r"):
            in_quotes = _ENDS_IN_QUOTES.fullmatch(b'"' + line if buffer else line)
            buffer.append(line + b"\n")
            if not in_quotes:
                yield b"".join(buffer)
                buffer = []
    if buffer:
        yield b"".join(buffer)
