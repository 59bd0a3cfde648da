"""Deterministic record identifiers for lineage tracking."""

from collections.abc import Iterable, Mapping

# Candidate record ID and source timestamp columns, in priority order.
RECORD_ID_COLUMNS = (
    "event_id",
    "lab_result_id",
    "diagnosis_id",
    "death_record_id",
    "encounter_id",
)
SOURCE_TIME_COLUMNS = (
    "source_timestamp",
    "event_timestamp",
    "last_updated_at",
    "result_timestamp",
    "admit_datetime",
)


def coalesce_existing(
    column_exprs: Mapping[str, str], candidates: tuple[str, ...], sql_type: str
) -> str:
    """Return the first non-null candidate column as `sql_type`, skipping those not in `column_exprs`."""
    existing_exprs = [
        column_exprs[name] for name in dict.fromkeys(candidates) if name in column_exprs
    ]
    return f"CAST(coalesce({', '.join([*existing_exprs, 'NULL'])}) AS {sql_type})"


def serialize_key(key_exprs: Iterable[str]) -> str:
    """Serialize a key as a string, using a JSON array for composite keys. Returns null if any part is null."""
    parts = [f"string({expr})" for expr in key_exprs]
    if len(parts) == 1:
        return parts[0]
    return f"IF({' OR '.join(f'{part} IS NULL' for part in parts)}, NULL, to_json(array({', '.join(parts)})))"


def trace_id(source_id: str, record_id: str, timestamp_str: str) -> str:
    """Return the SHA-256 hex digest of the three strings joined by '|', or null if any of them is null."""
    return f"sha2(concat({source_id}, '|', {record_id}, '|', {timestamp_str}), 256)"
