"""Timestamp formatting and arithmetic."""

from collections.abc import Sequence
from datetime import datetime

from wardgate.functions.sql import literal

# Spark datetime pattern for ISO-8601 timestamps with microseconds and a numeric UTC offset.
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def format_iso_timestamp(timestamp: str) -> str:
    """Like 2025-03-01T08:05:09.250000+00:00; a fraction of zero is left out."""
    return f"replace(date_format({timestamp}, {literal(ISO_PATTERN)}), '.000000', '')"


def seconds_between(start: str, end: str) -> str:
    """Return seconds from `start` to `end` as a double with microsecond precision; negative if `end` is earlier."""
    return f"((unix_micros({end}) - unix_micros({start})) / 1e6)"


def month_start(timestamp: str) -> str:
    return f"trunc(to_date({timestamp}), 'month')"


def first_cutoff_after(timestamp: str, cutoffs: Sequence[datetime]) -> str:
    """Return the index of the first cutoff strictly after `timestamp`, or null. `cutoffs` must be ascending."""
    cases = [
        f"WHEN {timestamp} < {literal(cutoff)} THEN {index}"
        for index, cutoff in enumerate(cutoffs)
    ]
    return f"CASE {' '.join(cases)} END"
