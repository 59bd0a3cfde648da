"""Run lifecycle shared by all change data capture (CDC) strategies."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from wardgate import storage
from wardgate.catalog import Job
from wardgate.execution import short_lived_scratch, summarize
from wardgate.operators.change_events import change_events
from wardgate.operators.validation import require_columns
from wardgate.sources.batches import BatchOutput
from wardgate.sources.change_logs import NO_OFFSET
from wardgate.sources.checkpoints import Checkpoint
from wardgate.sources.error_reports import MissingColumnReport
from wardgate.sources.folders import JobFolders
from wardgate.sources.formats import CSV, EVENT_PARQUET, JSON_DOCUMENTS, FileFormat
from wardgate.sources.tables import Extract
from wardgate.sources.telemetry import RunMetrics, job_identity, write_telemetry

logger = logging.getLogger(__name__)

CAPTURE_LOG_SCHEMA = """
    job_id string, strategy string, source_id string, run_no int, previous_offset bigint, new_offset bigint,
    previous_watermark timestamp, new_watermark timestamp, rows_read bigint, inserts bigint, updates bigint,
    deletes bigint, events_emitted bigint, quarantined bigint, last_txn_id string"""


@dataclass(frozen=True)
class CaptureLog:
    """Results of one CDC run. Defaults represent a run with no new input. Watermarks are ISO-8601 strings."""

    run_no: int
    previous_offset: int
    new_offset: int
    previous_watermark: str | None
    new_watermark: str | None
    rows_read: int = 0
    inserts: int = 0
    updates: int = 0
    deletes: int = 0
    events_emitted: int = 0
    quarantined: int = 0
    malformed_records: int = 0
    last_txn_id: str | None = None
    ingestion_latency_seconds: float = 0.0
    processing_lag_seconds: float = 0.0

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> Self:
        return cls(
            **{
                name: value
                for name, value in document.items()
                if name in cls.__dataclass_fields__
            }
        )

    @property
    def metrics(self) -> RunMetrics:
        return RunMetrics(
            self.rows_read,
            self.events_emitted,
            self.quarantined,
            self.ingestion_latency_seconds,
            self.processing_lag_seconds,
        )


@dataclass(frozen=True)
class CaptureRun:
    """Context for an in-progress CDC run."""

    checkpoint: Checkpoint
    captured_at: datetime

    @property
    def run_no(self) -> int:
        return self.checkpoint.run_no + 1

    @property
    def batch_no(self) -> int:
        return self.checkpoint.batch_no + 1


class Capture(ABC):
    """Base class for converting new input rows into change events with exactly-once semantics.

    A run writes its events and failed rows as the next batch after the checkpoint, writes its log, and saves
    the checkpoint last. Saving the checkpoint publishes the batch. A run interrupted before then publishes
    nothing, and the next run rewrites the same batch.

    If the checkpoint is lost, all input is reprocessed but no events are lost: numbering resumes from stored batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: Job,
        output_root: str,
        name: str | None = None,
        event_format: FileFormat = EVENT_PARQUET,
    ) -> None:
        """`name` isolates the outputs of multiple instances of the same job; it defaults to the job ID."""
        self.spark = spark
        self.job = job
        self.source = job.source
        self.folders = JobFolders(output_root, name or job.job_id)
        self._checkpoint_path = f"{self.folders.checkpoint}.json"
        self._events = BatchOutput(
            spark,
            self.folders.events,
            f"{self._event_schema}, run_no int",
            event_format,
        )
        self._quarantine = BatchOutput(
            spark, self.folders.quarantine, self._quarantine_schema, CSV
        )
        self.error_report = MissingColumnReport(
            spark, self.source.contract, self.folders
        )

    @property
    @abstractmethod
    def delivery_order(self) -> str:
        """A bigint expression over the input that increases in this strategy's processing order."""

    @abstractmethod
    def read_input(self, data_dir: str) -> Extract:
        """Read the job's input table from `data_dir`."""

    @property
    @abstractmethod
    def _order_column(self) -> str: ...

    @property
    @abstractmethod
    def _event_schema(self) -> str: ...

    @property
    @abstractmethod
    def _quarantine_schema(self) -> str: ...

    @abstractmethod
    def _capture(self, extract: Extract, run: CaptureRun) -> dict[str, Any]:
        """Write the run's batch if there is new input, and return the updated `CaptureLog` fields."""

    def run(
        self, table: DataFrame | Extract, delivery_id: str | None = None
    ) -> CaptureLog:
        """Capture changes in `table` since the last checkpoint.

        If `delivery_id` matches the previous run's, skip processing and return that run's log.
        """
        extract = Extract.of(table)
        checkpoint = self.checkpoint()
        if delivery_id is not None and delivery_id == checkpoint.delivery_id:
            return CaptureLog.from_document(
                storage.read_json_document(
                    self.spark, self._log_path(checkpoint.run_no)
                )
            )
        require_columns(extract.rows, self.source, [self._order_column])
        if Checkpoint.load(self.spark, self._checkpoint_path) is None:
            # Save a checkpoint first so recovery cannot mistake an interrupted run's batch for a published one.
            checkpoint.save(self.spark, self._checkpoint_path)
        run = CaptureRun(checkpoint, datetime.now(UTC))
        offset = checkpoint.last_offset
        watermark = checkpoint.last_watermark
        with short_lived_scratch(self.spark):
            log = replace(
                CaptureLog(run.run_no, offset, offset, watermark, watermark),
                **self._capture(extract, run),
            )
        self._report(log, extract, run.captured_at)
        Checkpoint(
            run_no=run.run_no,
            batch_no=run.batch_no if log.rows_read else checkpoint.batch_no,
            next_event_offset=checkpoint.next_event_offset + log.events_emitted,
            last_offset=log.new_offset,
            last_watermark=log.new_watermark,
            delivery_id=delivery_id,
        ).save(self.spark, self._checkpoint_path)
        return log

    def run_on(self, data_dir: str, delivery_id: str | None = None) -> CaptureLog:
        return self.run(self.read_input(data_dir), delivery_id)

    def checkpoint(self) -> Checkpoint:
        return (
            Checkpoint.load(self.spark, self._checkpoint_path)
            or self._recovered_checkpoint()
        )

    def reset(self) -> None:
        """Reset the checkpoint so the next run reprocesses all input, appending to the published events."""
        reset_checkpoint = replace(
            self.checkpoint(),
            last_offset=NO_OFFSET,
            last_watermark=None,
            delivery_id=None,
        )
        reset_checkpoint.save(self.spark, self._checkpoint_path)

    def events(self) -> DataFrame:
        return self._published(self._events)

    def quarantined(self) -> DataFrame:
        return self._published(self._quarantine)

    def logs(self) -> DataFrame:
        logs_df = JSON_DOCUMENTS.read_if_present(
            self.spark, self.folders.run_log, CAPTURE_LOG_SCHEMA
        )
        return logs_df.where(f"run_no <= {self.checkpoint().run_no}")

    def _recovered_checkpoint(self) -> Checkpoint:
        """Rebuild the checkpoint, treating all input as unread and all committed event batches as published."""
        batch_no = max(self._events.batch_ids(), default=0)
        logged_runs = storage.count_glob_matches(
            self.spark, f"{self.folders.run_log}/run-*.json"
        )
        if not batch_no:
            return Checkpoint(run_no=logged_runs)
        logger.warning(
            "Checkpoint %s is absent or unreadable; all input will be read again",
            self._checkpoint_path,
        )
        event_stats = summarize(
            self._events.read(), events="count(*)", run_no="coalesce(max(run_no), 0)"
        )
        return Checkpoint(
            max(logged_runs, event_stats["run_no"]), batch_no, event_stats["events"]
        )

    def _published(self, output: BatchOutput) -> DataFrame:
        last_batch_no = self.checkpoint().batch_no
        return output.read(
            [batch_id for batch_id in output.batch_ids() if batch_id <= last_batch_no]
        ).drop("batch_id")

    def _write_events(self, run: CaptureRun, changes_df: DataFrame) -> None:
        events_df = change_events(changes_df, self.source, run.captured_at)
        self._events.replace(
            run.batch_no, events_df.selectExpr("*", f"{run.run_no} AS run_no")
        )

    def _write_if_any(
        self,
        output: BatchOutput,
        run: CaptureRun,
        count: int,
        rows: Callable[[], DataFrame],
    ) -> None:
        """Write a side output batch, skipping an empty one unless it must overwrite an interrupted run's output."""
        if count or output.has(run.batch_no):
            output.replace(run.batch_no, rows())

    def _log_path(self, run_no: int) -> str:
        return f"{self.folders.run_log}/run-{run_no:09d}.json"

    def _report(self, log: CaptureLog, extract: Extract, started_at: datetime) -> None:
        document = {
            **job_identity(self.job),
            "strategy": self.job.kind,
            **asdict(log),
            "undeclared_columns": list(extract.undeclared_columns),
            "finished_at": datetime.now(UTC),
        }
        storage.write_document(self.spark, self._log_path(log.run_no), document)
        storage.write_document(self.spark, self.folders.summary, document)
        write_telemetry(
            self.spark, self.job, self.folders, log.metrics, started_at, log.run_no
        )
