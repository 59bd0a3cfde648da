"""Audit reports on archived envelopes. Each takes the output of `sources.archive.parse_lines`."""

from pyspark.sql import DataFrame

from wardgate.catalog import Source
from wardgate.execution import materialize
from wardgate.functions.lineage import RECORD_ID_COLUMNS, serialize_key, trace_id
from wardgate.functions.parsing import as_time, parsed
from wardgate.functions.sql import (
    alias_columns,
    flatten_struct,
    literal,
    named_struct,
    quoted,
)
from wardgate.functions.times import seconds_between
from wardgate.operators.rows import aggregate, filter_without_pushdown

INGESTION_TIME = as_time("envelope.ingestion_timestamp")

_SOURCE_TIME = as_time("envelope.source_timestamp")
_RECORD_ID = f"coalesce({', '.join(f'envelope.payload[{literal(name)}]' for name in RECORD_ID_COLUMNS)})"


def build_line_index(lines: DataFrame) -> DataFrame:
    """Return the envelope metadata of each non-blank line, flagging unparseable lines as `corrupt`."""
    return lines.where("NOT blank").selectExpr(
        "file_path",
        "line_no",
        "envelope IS NULL AS corrupt",
        *flatten_struct(
            "envelope",
            [
                "event_id",
                "trace_id",
                "source_id",
                "dataset_id",
                "schema_version",
                "operation_type",
            ],
        ),
        f"{_SOURCE_TIME} AS source_timestamp",
        f"{INGESTION_TIME} AS ingestion_timestamp",
        f"{_RECORD_ID} AS record_id",
    )


def find_invalid_trace_ids(lines: DataFrame) -> DataFrame:
    """Find envelopes whose trace id cannot be reproduced from their source, record id and timestamp."""
    timestamp_expr = "coalesce(envelope.source_timestamp, envelope.ingestion_timestamp)"
    traces = filter_without_pushdown(lines, "envelope IS NOT NULL").selectExpr(
        "file_path",
        "line_no",
        "envelope.trace_id AS stored_trace_id",
        f"{trace_id('envelope.source_id', _RECORD_ID, timestamp_expr)} AS expected_trace_id",
    )
    invalid_df = filter_without_pushdown(
        traces, "coalesce(stored_trace_id != expected_trace_id, TRUE)"
    )
    finding = """
        CASE WHEN expected_trace_id IS NULL THEN 'unverifiable' WHEN stored_trace_id IS NULL THEN 'missing'
             ELSE 'mismatch' END"""
    return invalid_df.selectExpr(
        "file_path",
        "line_no",
        f"{finding} AS finding",
        "stored_trace_id",
        "expected_trace_id",
    )


def payload_fields(lines: DataFrame) -> DataFrame:
    """Report each payload field's counts, coverage and first/last seen times by source and schema version."""
    envelopes = filter_without_pushdown(
        lines, "envelope.payload IS NOT NULL"
    ).selectExpr(
        "struct(envelope.source_id, envelope.schema_version) AS layout",
        f"{INGESTION_TIME} AS ingested_at",
        "envelope.payload",
    )
    # JSON keys are never null, so a null sentinel key counts the envelopes in the same pass.
    field_name_expr = (
        "explode(array_append(array_distinct(map_keys(payload)), NULL)) AS field_name"
    )
    counts = aggregate(
        envelopes.selectExpr("*", field_name_expr),
        ["layout", "field_name"],
        envelope_count="count(*)",
        null_count="count_if(payload[field_name] IS NULL)",
        first_seen="min(ingested_at)",
        last_seen="max(ingested_at)",
    )
    counts = materialize(counts, "payload-fields")
    totals = counts.where("field_name IS NULL").selectExpr(
        "layout", "envelope_count AS total"
    )
    return (
        counts.where("field_name IS NOT NULL")
        .join(totals, "layout")
        .selectExpr(
            "layout.*",
            "field_name",
            "envelope_count",
            "null_count",
            "envelope_count / total AS coverage",
            "first_seen",
            "last_seen",
        )
    )


def compute_run_timings(lines: DataFrame) -> DataFrame:
    """Compute latency, lag and throughput of the run that wrote each file, using envelopes with both timestamps."""
    timestamps = lines.selectExpr(
        "file_path",
        "envelope IS NOT NULL AS wrapped",
        f"{_SOURCE_TIME} AS sent",
        f"{INGESTION_TIME} AS stored",
    )
    paired_timestamps = timestamps.selectExpr(
        "file_path",
        "wrapped",
        "IF(stored IS NULL, NULL, sent) AS sent",
        "IF(sent IS NULL, NULL, stored) AS stored",
    )
    return aggregate(
        paired_timestamps,
        ["file_path"],
        records_ingested="count_if(wrapped)",
        timed_records="count(sent)",
        ingestion_latency_seconds=f"coalesce(avg({seconds_between('sent', 'stored')}), 0D)",
        processing_lag_seconds=f"coalesce({seconds_between('max(sent)', 'max(stored)')}, 0D)",
        throughput_rps=f"coalesce(try_divide(count(sent), {seconds_between('min(stored)', 'max(stored)')}), 0D)",
    )


def get_latest_payloads(lines: DataFrame, source: Source) -> DataFrame:
    """Return the latest typed payload and the envelope count for each record of a source."""
    raw_exprs = {
        name: f"envelope.payload[{literal(name)}]" for name in source.contract.columns
    }
    record_id = serialize_key(raw_exprs[name] for name in source.key_columns)
    predicate = (
        f"envelope.source_id = {literal(source.source_id)} AND {record_id} IS NOT NULL"
    )
    versions = filter_without_pushdown(lines, predicate).selectExpr(
        f"{record_id} AS record_id",
        f"struct({INGESTION_TIME} AS ingested_at, file_path, line_no, {named_struct(raw_exprs)} AS texts) AS copy",
    )
    latest_df = aggregate(
        versions, ["record_id"], latest="max(copy)", envelope_count="count(*)"
    )
    values = {
        field.name: parsed(f"latest.texts.{quoted(field.name)}", field.type)
        for field in source.contract.fields
    }
    return latest_df.selectExpr(
        *alias_columns(values),
        "latest.ingested_at AS ingestion_timestamp",
        "envelope_count",
    )
