"""Streaming ingestion of records into lineage envelopes."""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wardgate import storage
from wardgate.catalog import Job, Scenario
from wardgate.catalog.model import look_up
from wardgate.execution import run_concurrently, summarize
from wardgate.functions.times import seconds_between
from wardgate.operators.envelopes import wrap_in_envelopes, typed_envelope_schema
from wardgate.operators.validation import IS_ACCEPTED, IS_FAILED, ValidationResult
from wardgate.sources.batches import BatchOutput
from wardgate.sources.folders import JobFolders
from wardgate.sources.formats import ENVELOPE_LINES, JSON_DOCUMENTS
from wardgate.sources.tables import Extract
from wardgate.sources.telemetry import (
    RunMetrics,
    job_identity,
    staleness_aggregates,
    write_telemetry,
)
from wardgate.streaming.base import ValidatingStreamJob
from wardgate.streaming.feeds import Feed, FeedReplay

_PROGRESS_SCHEMA = """
    batch_id bigint, records_read bigint, records_ingested bigint, records_failed bigint,
    ingestion_latency_seconds double, processing_lag_seconds double, latest_source_micros bigint,
    ingested_at timestamp, started_at timestamp, ended_at timestamp"""


class StreamIngestion(ValidatingStreamJob):
    """Appends an INSERT envelope for every accepted row, including late data, and logs metrics per micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        job: Job,
        output_root: str,
        scenario: str = Scenario.STEADY,
        ingested_at: datetime | None = None,
    ) -> None:
        """The 'steady' and 'burst' scenarios run as separate jobs, with the scenario appended to the job id.

        Envelopes are timestamped with `ingested_at`, which defaults to the start time of their batch.
        """
        self.scenario = look_up(
            "scenario", scenario, {choice.value: choice for choice in Scenario}
        )
        self.job = replace(job, job_id=f"{job.job_id}_{self.scenario}")
        super().__init__(spark, job.source, JobFolders(output_root, self.job.job_id))
        self.envelopes = BatchOutput(
            spark,
            self.folders.accepted,
            typed_envelope_schema(job.source),
            ENVELOPE_LINES,
        )
        self._ingested_at = ingested_at
        self._undeclared_columns: set[str] = set()

    def run(self, feed: Feed | FeedReplay) -> dict[str, Any]:
        """Process all available input, then write and return a summary of the micro-batches since the last report."""
        self.drain(feed)
        return self._report()

    def progress(self) -> DataFrame:
        """Return the record counts and timings of every micro-batch processed so far."""
        return JSON_DOCUMENTS.read_if_present(
            self.spark, self.folders.run_log, _PROGRESS_SCHEMA
        )

    def _take(self, extract: Extract, batch_id: int) -> None:
        self._undeclared_columns.update(extract.undeclared_columns)
        super()._take(extract, batch_id)

    def _deliver(self, validated: ValidationResult, batch_id: int) -> None:
        started_at = datetime.now(UTC)
        ingested_at = self._ingested_at or started_at
        source_time = f"IF({IS_ACCEPTED}, {validated.time_value(self.source.watermark_column)}, NULL)"
        compute_metrics = partial(
            summarize,
            validated.rows,
            records_read="count(*)",
            records_ingested=f"count_if({IS_ACCEPTED})",
            records_failed=f"count_if({IS_FAILED})",
            latest_source_micros=f"unix_micros(max({source_time}))",
            **staleness_aggregates(source_time, ingested_at),
        )
        envelopes_df = wrap_in_envelopes(
            validated.accepted(), self.source, "INSERT", ingested_at
        )
        metrics, _ = run_concurrently(
            self.spark,
            [compute_metrics, lambda: self.envelopes.append(batch_id, envelopes_df)],
        )
        timestamps = {
            "ingested_at": ingested_at,
            "started_at": started_at,
            "ended_at": datetime.now(UTC),
        }
        path = f"{self.folders.run_log}/batch-{batch_id:09d}.json"
        storage.write_document(
            self.spark, path, {"batch_id": batch_id, **metrics, **timestamps}
        )

    def _report(self) -> dict[str, Any]:
        first_batch_id = (
            storage.read_json_document(self.spark, self.folders.summary) or {}
        ).get("next_batch_id", 0)
        totals = summarize(
            self.progress().where(f"batch_id >= {first_batch_id}"),
            records_read="coalesce(sum(records_read), 0)",
            records_ingested="coalesce(sum(records_ingested), 0)",
            records_failed="coalesce(sum(records_failed), 0)",
            ingestion_latency_seconds=(
                "coalesce(try_divide(sum(ingestion_latency_seconds * records_ingested), sum(records_ingested)), 0D)"
            ),
            processing_lag_seconds="coalesce((unix_micros(max(ingested_at)) - max(latest_source_micros)) / 1e6, 0D)",
            started_at="coalesce(min(started_at), now())",
            busy_seconds=f"coalesce(sum({seconds_between('started_at', 'ended_at')}), 0D)",
            next_batch_id=f"coalesce(max(batch_id) + 1, {first_batch_id})",
        )
        started_at, busy_seconds, next_batch_id = map(
            totals.pop, ("started_at", "busy_seconds", "next_batch_id")
        )
        metrics = RunMetrics(**totals)
        write_telemetry(
            self.spark,
            self.job,
            self.folders,
            metrics,
            started_at,
            first_batch_id + 1,
            busy_seconds,
        )
        csv_batch_ids = [
            batch_id
            for batch_id in self.malformed.batch_ids()
            if batch_id >= first_batch_id
        ]
        summary = {
            **job_identity(self.job),
            "scenario": f"{self.scenario}_stream",
            "records_total_input": totals.pop("records_read"),
            "records_quarantined": metrics.records_failed,
            **totals,
            "malformed_records": (
                self.malformed.read(csv_batch_ids).count() if csv_batch_ids else 0
            ),
            "undeclared_columns": sorted(self._undeclared_columns),
            "next_batch_id": next_batch_id,
            "finished_at": datetime.now(UTC),
        }
        storage.replace_document(self.spark, self.folders.summary, summary)
        return summary


def run_scenarios(
    spark: SparkSession,
    job: Job,
    feed: Feed | FeedReplay,
    output_root: str,
    scenarios: Iterable[str] = Scenario,
    ingested_at: datetime | None = None,
) -> Iterator[tuple[StreamIngestion, dict[str, Any]]]:
    """Ingest a feed under each scenario sequentially, yielding each job and its summary as it finishes."""
    for ingestion in [
        StreamIngestion(spark, job, output_root, scenario, ingested_at)
        for scenario in scenarios
    ]:
        yield ingestion, ingestion.run(feed)
