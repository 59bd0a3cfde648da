"""Entry point that runs all ingestion phases in order."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import SparkSession

from wardgate import storage
from wardgate.catalog import Catalog, Job, JobKind
from wardgate.catalog.model import look_up
from wardgate.execution import run_concurrently
from wardgate.jobs.capture_scenarios import STRATEGIES, create_capture
from wardgate.jobs.initial_load import load_all_sources
from wardgate.jobs.profiling import profile_and_synthesize
from wardgate.jobs.telemetry import consolidate_telemetry
from wardgate.sources.folders import JobFolders, telemetry_folder
from wardgate.sources.tables import read_sources, detect_table_format
from wardgate.sources.telemetry import read_telemetry
from wardgate.streaming.feeds import source_feed
from wardgate.streaming.ingest import StreamIngestion

PHASES = ("profile", "initial_load", "stream", "capture", "telemetry")

PHASE_COUNTS_SCHEMA = "phase string, source_id string, records_read bigint, records_written bigint, records_failed bigint"


@dataclass(frozen=True)
class PhaseCounts:
    """Record counts for one phase and source. For the capture phase, `phase` is the CDC strategy name."""

    phase: str
    source_id: str
    records_read: int
    records_written: int
    records_failed: int


@dataclass(frozen=True)
class FullRun:
    """Runs all regular jobs in a catalog against the data directory.

    Each completed phase writes a completion marker under the run ID. Restarting with the same ID skips those
    phases and runs the rest; a new ID reloads the extracts and captures new changes.
    """

    spark: SparkSession
    catalog: Catalog
    data_dir: str
    output_root: str
    run_id: str = "initial"

    def run(self, phases: Sequence[str] = PHASES) -> list[PhaseCounts]:
        """Run the given phases sequentially, stopping at the first failure."""
        if tuple(phases) == PHASES:
            self._check_inputs()
        return [counts for phase in phases for counts in self._run_phase(phase)]

    def _check_inputs(self) -> None:
        input_tables = [job.input_table for job in self.catalog.regular_jobs(*JobKind)]
        for table in dict.fromkeys([*self.catalog.sources, *input_tables]):
            detect_table_format(self.spark, self.data_dir, table)

    def _run_phase(self, phase: str) -> list[PhaseCounts]:
        handlers = (
            self._profile,
            self._initial_load,
            self._stream,
            self._capture,
            self._telemetry,
        )
        handler = look_up("phase", phase, dict(zip(PHASES, handlers, strict=True)))
        marker_path = f"{JobFolders(self.output_root, 'full_run').run_log}/{self.run_id}/{phase}.json"
        if marker := storage.read_json_document(self.spark, marker_path):
            return [PhaseCounts(**counts) for counts in marker["tallies"]]
        phase_counts = handler()
        storage.write_document(
            self.spark,
            marker_path,
            {"tallies": [asdict(counts) for counts in phase_counts]},
        )
        return phase_counts

    def _profile(self) -> list[PhaseCounts]:
        extracts = read_sources(
            self.spark, self.data_dir, self.catalog.sources.values()
        )
        report = profile_and_synthesize(self.spark, extracts, self.output_root)
        row_counts = dict.fromkeys(
            (entry["source_id"], entry["real_rows"], entry["synthetic_rows"])
            for entry in report
        )
        return [
            PhaseCounts("profile", *counts, records_failed=0) for counts in row_counts
        ]

    def _initial_load(self) -> list[PhaseCounts]:
        summaries = load_all_sources(
            self.spark, self.catalog, self.data_dir, self.output_root
        )
        return [_build_phase_counts("initial_load", summary) for summary in summaries]

    def _stream(self) -> list[PhaseCounts]:
        phase_counts = []
        for job in self.catalog.regular_jobs(JobKind.STREAM):
            feed = source_feed(self.spark, self.data_dir, job.source)
            summary = StreamIngestion(self.spark, job, self.output_root).run(feed)
            phase_counts.append(_build_phase_counts("stream", summary))
        return phase_counts

    def _capture(self) -> list[PhaseCounts]:
        jobs = self.catalog.regular_jobs(*STRATEGIES)
        return run_concurrently(
            self.spark, [partial(self._capture_with, job) for job in jobs]
        )

    def _capture_with(self, job: Job) -> PhaseCounts:
        capture = create_capture(self.spark, job, self.output_root)
        log = capture.run_on(self.data_dir, delivery_id=self.run_id)
        return PhaseCounts(
            job.kind.value,
            job.source.source_id,
            log.rows_read,
            log.events_emitted,
            log.quarantined,
        )

    def _telemetry(self) -> list[PhaseCounts]:
        runs = read_telemetry(self.spark, telemetry_folder(self.output_root))
        summary = consolidate_telemetry(runs, self.output_root)
        counts = (
            summary[f"total_records_{name}"] for name in ("read", "ingested", "failed")
        )
        return [PhaseCounts("telemetry", "all", *counts)]


def _build_phase_counts(phase: str, summary: dict) -> PhaseCounts:
    counts = (
        summary[f"records_{name}"] for name in ("total_input", "ingested", "failed")
    )
    return PhaseCounts(phase, summary["source_id"], *counts)
