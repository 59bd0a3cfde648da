"""Create CDC strategies and compare them under steady and burst delivery."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wardgate import storage
from wardgate.catalog import Job, JobKind, Scenario
from wardgate.catalog.model import look_up
from wardgate.execution import run_concurrently
from wardgate.jobs.capture import Capture
from wardgate.jobs.log_capture import TriggerCapture, WalCapture
from wardgate.jobs.timestamp_capture import TimestampCapture
from wardgate.operators.batching import split_by_range
from wardgate.sources.folders import JobFolders
from wardgate.sources.formats import EVENT_PARQUET, FileFormat

STRATEGIES = {
    JobKind.TIMESTAMP_CDC: TimestampCapture,
    JobKind.TRIGGER_CDC: TriggerCapture,
    JobKind.LOG_CDC: WalCapture,
}

COMPARISON_SCHEMA = """
    strategy string, scenario string, rows_read bigint, inserts bigint, updates bigint, deletes bigint,
    events_emitted bigint, quarantined bigint, last_offset bigint, last_watermark timestamp"""

_COUNTS = (
    "rows_read",
    "inserts",
    "updates",
    "deletes",
    "events_emitted",
    "quarantined",
)


def create_capture(
    spark: SparkSession,
    job: Job,
    output_root: str,
    name: str | None = None,
    event_format: FileFormat = EVENT_PARQUET,
) -> Capture:
    """Create the CDC strategy for the job's kind."""
    return look_up("capture strategy", job.kind, STRATEGIES)(
        spark, job, output_root, name, event_format
    )


def compare_strategies(
    spark: SparkSession,
    jobs: Sequence[Job],
    data_dir: str,
    output_root: str,
    steady_slices: int = 3,
) -> list[dict[str, Any]]:
    """Run each job under both scenarios, with isolated outputs and checkpoints, and summarize the results.

    The burst scenario processes all input in one run. The steady scenario splits it into ascending ranges, with
    one run per range. Counts cover only this call, so a second call on the same input reports no events.
    """
    scenario_runs = []
    for job in jobs:
        input_df = create_capture(spark, job, output_root).read_input(data_dir).rows
        for scenario, slices in ((Scenario.STEADY, steady_slices), (Scenario.BURST, 1)):
            capture = create_capture(
                spark, job, output_root, f"{job.job_id}_{scenario}"
            )
            scenario_runs.append(
                partial(_run_scenario, capture, input_df, scenario, slices)
            )
    summaries = run_concurrently(spark, scenario_runs)
    document = {"generated_at": datetime.now(UTC), "summaries": summaries}
    storage.write_document(
        spark, JobFolders(output_root, "capture_comparison").summary, document
    )
    return summaries


def _run_scenario(
    capture: Capture, table: DataFrame, scenario: Scenario, slices: int
) -> dict[str, Any]:
    logs = [
        capture.run(batch_df)
        for batch_df in split_by_range(table, capture.delivery_order, slices)
    ]
    return {
        "strategy": capture.job.kind,
        "scenario": scenario,
        **{metric: sum(getattr(log, metric) for log in logs) for metric in _COUNTS},
        "last_offset": (
            None if capture.job.kind is JobKind.TIMESTAMP_CDC else logs[-1].new_offset
        ),
        "last_watermark": logs[-1].new_watermark,
    }
