"""Ingestion of one input via initial load, streaming and CDC, to check that the modes are consistent."""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from wardgate.catalog import Job, JobKind, Source
from wardgate.errors import MissingColumnError
from wardgate.execution import run_concurrently, short_lived_scratch
from wardgate.jobs.initial_load import InitialLoad
from wardgate.jobs.timestamp_capture import TimestampCapture
from wardgate.streaming.feeds import FeedReplay
from wardgate.streaming.ingest import StreamIngestion

OUTCOME_SCHEMA = """
    mode string, status string, records_ingested bigint, records_quarantined bigint, missing_column_errors bigint"""

# A job's outputs: accepted rows, quarantined rows and the error report.
_Outputs = tuple[DataFrame, DataFrame, DataFrame]


def ingest_all_modes(
    raw: DataFrame, source: Source, output_root: str
) -> list[dict[str, Any]]:
    """Run the three jobs concurrently with separate outputs and return the row counts for each.

    If the input is missing a column that a job depends on, that job writes nothing and has the status 'refused'.
    """
    runners = {
        JobKind.INITIAL_LOAD: _load,
        JobKind.STREAM: _stream,
        JobKind.TIMESTAMP_CDC: _capture,
    }

    def run_mode(kind: JobKind) -> dict[str, Any]:
        job = Job(f"{source.source_id}_{kind}", kind, source)
        try:
            accepted_df, quarantined_df, errors_df = runners[kind](
                raw, job, output_root
            )
        except MissingColumnError:
            status, counts = "refused", [0, 0, 0]
        else:
            outputs = (
                accepted_df,
                quarantined_df,
                errors_df.where("error_type = 'missing_column'"),
            )
            status, counts = "completed", [df.count() for df in outputs]
        metric_names = (
            "records_ingested",
            "records_quarantined",
            "missing_column_errors",
        )
        return {
            "mode": kind,
            "status": status,
            **dict(zip(metric_names, counts, strict=True)),
        }

    return run_concurrently(
        raw.sparkSession, [partial(run_mode, kind) for kind in runners]
    )


def _load(raw: DataFrame, job: Job, output_root: str) -> _Outputs:
    load = InitialLoad(raw.sparkSession, job, output_root)
    load.run(raw)
    return load.envelopes(), load.quarantined(), load.error_report()


def _stream(raw: DataFrame, job: Job, output_root: str) -> _Outputs:
    ingestion = StreamIngestion(raw.sparkSession, job, output_root)
    with short_lived_scratch(raw.sparkSession):
        FeedReplay.of(raw).run_with_restart(ingestion.run)
    return (
        ingestion.envelopes.read(),
        ingestion.quarantine.read(),
        ingestion.error_report.read(),
    )


def _capture(raw: DataFrame, job: Job, output_root: str) -> _Outputs:
    capture = TimestampCapture(raw.sparkSession, job, output_root)
    capture.run(raw)
    return capture.events(), capture.quarantined(), capture.error_report.read()
