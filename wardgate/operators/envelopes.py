"""Lineage envelopes: the metadata attached to every accepted record."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from wardgate.catalog import Source
from wardgate.functions.lineage import (
    RECORD_ID_COLUMNS,
    SOURCE_TIME_COLUMNS,
    coalesce_existing,
    serialize_key,
    trace_id,
)
from wardgate.functions.parsing import as_time
from wardgate.functions.sql import alias_columns, literal, named_struct, quoted
from wardgate.functions.times import format_iso_timestamp
from wardgate.sources.archive import envelope_schema
from wardgate.sources.schemas import accepted_schema


def with_lineage(
    records: DataFrame, source: Source, ingested_at: datetime
) -> DataFrame:
    """Add `_record_id`, `_source_timestamp` (an ISO string) and the `_trace_id` derived from them.

    The same version of a record gets the same trace id regardless of when or how it is delivered. Records
    with no parseable timestamp fall back to the ingestion time; those with no identifier get no trace id.
    """
    dtypes = dict(records.dtypes)
    string_exprs = {name: f"string({quoted(name)})" for name in dtypes}
    time_exprs = {
        name: quoted(name) if dtype == "timestamp" else as_time(quoted(name))
        for name, dtype in dtypes.items()
    }
    key = serialize_key(string_exprs.get(name, "NULL") for name in source.key_columns)
    record_id = f"coalesce({key}, {coalesce_existing(string_exprs, RECORD_ID_COLUMNS, 'string')})"
    source_time = coalesce_existing(
        time_exprs, (source.watermark_column, *SOURCE_TIME_COLUMNS), "timestamp"
    )
    trace_time = (
        f"coalesce(_source_timestamp, {format_iso_timestamp(literal(ingested_at))})"
    )
    keyed_df = records.selectExpr(
        "*",
        f"{record_id} AS _record_id",
        f"{format_iso_timestamp(source_time)} AS _source_timestamp",
    )
    return keyed_df.selectExpr(
        "*",
        f"{trace_id(literal(source.source_id), '_record_id', trace_time)} AS _trace_id",
    )


def payload(records: DataFrame, columns: Sequence[str]) -> str:
    """Build a JSON-ready struct expression for the columns, with timestamps formatted as ISO strings."""
    dtypes = dict(records.dtypes)
    return named_struct(
        {
            name: (
                format_iso_timestamp(quoted(name))
                if dtypes[name] == "timestamp"
                else quoted(name)
            )
            for name in columns
        }
    )


def payload_json(records: DataFrame, columns: Sequence[str]) -> str:
    """Build an expression that serializes the payload as single-line JSON, keeping null fields."""
    return f"to_json({payload(records, columns)}, map('ignoreNullFields', 'false'))"


def wrap_in_envelopes(
    records: DataFrame,
    source: Source,
    operation: str,
    ingested_at: datetime,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Wrap each record in an envelope with a unique event id, passing `carry` columns through beside the payload."""
    ingestion_time = format_iso_timestamp(literal(ingested_at))
    envelope = {
        "event_id": "uuid()",
        "event_timestamp": ingestion_time,
        "source_timestamp": "_source_timestamp",
        "schema_version": literal(source.dataset.schema_version),
        "ingestion_timestamp": ingestion_time,
        "operation_type": literal(operation),
        "trace_id": "_trace_id",
        "source_id": literal(source.source_id),
        "dataset_id": literal(source.dataset.dataset_id),
        "payload": payload(records, source.contract.columns),
    }
    return with_lineage(records, source, ingested_at).selectExpr(
        *alias_columns(envelope), *carry
    )


def typed_envelope_schema(source: Source) -> str:
    """Return the schema for reading a source's envelopes with a typed payload."""
    return envelope_schema(f"struct<{accepted_schema(source.contract)}>")
