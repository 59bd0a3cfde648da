"""Streaming jobs for bedside readings: hourly quality metrics, sessionization and encounter enrichment."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardgate.catalog import Source
from wardgate.execution import materialize
from wardgate.functions.times import seconds_between
from wardgate.operators.clinical import enrich_with_encounters
from wardgate.operators.rows import aggregate
from wardgate.operators.sessions import compute_activity_spans, join_spans
from wardgate.operators.validation import (
    IS_ACCEPTED,
    IS_FAILED,
    ValidationResult,
    validate,
)
from wardgate.sources.batches import BatchOutput, MergedTable
from wardgate.sources.folders import JobFolders
from wardgate.sources.schemas import cleaned_schema
from wardgate.streaming.base import StreamJob, ValidatingStreamJob

MONITORING_GAP = timedelta(minutes=30)

_HOURLY_AGGREGATES = {
    "row_count": "count(*)",
    "accepted_rows": f"count_if({IS_ACCEPTED})",
    "quarantined_rows": f"count_if({IS_FAILED})",
    "poor_signal_rows": f"count_if({IS_ACCEPTED} AND signal_quality = 'POOR')",
    "dropped_rows": f"count_if({IS_ACCEPTED} AND device_status = 'DROPPED')",
}


class HourlyQuality(StreamJob):
    """Aggregates row counts, validation failures and device issues by hour of source time.

    Late rows must still be counted in their hour, so windows can never be finalized. Instead, each
    micro-batch's partial aggregates are merged into the stored table.
    """

    def hours(self) -> DataFrame:
        mean_delay_expr = (
            "try_divide(delay_seconds, accepted_rows) AS mean_delay_seconds"
        )
        return self.table.read().selectExpr(
            "window_start", *_HOURLY_AGGREGATES, mean_delay_expr
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        delay_expr = seconds_between("source_timestamp", "last_updated_at")
        hourly_df = aggregate(
            validate(batch_df, self.source.contract).rows,
            ["date_trunc('hour', source_timestamp) AS window_start"],
            **_HOURLY_AGGREGATES,
            delay_seconds=f"sum(IF({IS_ACCEPTED}, {delay_expr}, NULL))",
        )
        self.table.merge(batch_id, hourly_df)

    @property
    def table(self) -> MergedTable:
        counts_schema = ", ".join(f"{name} bigint" for name in _HOURLY_AGGREGATES)
        sum_exprs = {
            name: f"sum({name})" for name in [*_HOURLY_AGGREGATES, "delay_seconds"]
        }
        return MergedTable(
            self.spark,
            self.folders.table,
            f"window_start timestamp, {counts_schema}, delay_seconds double",
            lambda df: aggregate(df, ["window_start"], **sum_exprs),
        )


class MonitoringSessions(StreamJob):
    """Groups each encounter's readings into sessions of continuous monitoring.

    A late reading can merge two sessions at any time, so sessions can never be finalized and evicted from a
    state store. Instead, each micro-batch's sessions are merged into the stored table.
    """

    @property
    def table(self) -> MergedTable:
        schema = """
            encounter_id string, session_start timestamp, session_end timestamp, reading_count bigint,
            dropped_count bigint"""
        merge_sessions = partial(join_spans, key="encounter_id", gap=MONITORING_GAP)
        return MergedTable(self.spark, self.folders.table, schema, merge_sessions)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        spans_df = compute_activity_spans(
            validate(batch_df, self.source.contract).cleaned(),
            "encounter_id",
            "event_timestamp",
            MONITORING_GAP,
            reading_count="count(*)",
            dropped_count="count_if(device_status = 'DROPPED')",
        )
        self.table.merge(batch_id, spans_df)


class StayEnrichment(ValidatingStreamJob):
    """Enriches each accepted reading with its encounter details and appends it to the output."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        folders: JobFolders,
        encounters_df: DataFrame,
    ) -> None:
        """`encounters_df` has one row per encounter. It is materialized to avoid recomputing it per micro-batch."""
        super().__init__(spark, source, folders)
        self._encounters = materialize(encounters_df, "stays")
        stay_schema = "patient_id string, admission_service string, location string, stay_status string"
        self.enriched = BatchOutput(
            spark, folders.accepted, f"{cleaned_schema(source.contract)}, {stay_schema}"
        )

    def _deliver(self, validated: ValidationResult, batch_id: int) -> None:
        self.enriched.append(
            batch_id, enrich_with_encounters(validated.cleaned(), self._encounters)
        )
