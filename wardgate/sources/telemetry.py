"""Read and write telemetry, stored as one JSON document per job run."""

from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardgate import storage
from wardgate.catalog import Job
from wardgate.execution import empty_table
from wardgate.functions.json_text import parse_json_object
from wardgate.functions.parsing import finite_or_null
from wardgate.functions.sql import alias_columns, literal
from wardgate.functions.times import seconds_between
from wardgate.operators.rows import filter_without_pushdown
from wardgate.session import set_utc_timezone
from wardgate.sources.folders import JobFolders
from wardgate.sources.formats import PARQUET, FileFormat

# Field names and SQL types of a telemetry document.
TELEMETRY_FIELDS = {
    "job_id": "string",
    "source_id": "string",
    "dataset_id": "string",
    "execution_mode": "string",
    "records_read": "bigint",
    "records_ingested": "bigint",
    "records_failed": "bigint",
    "ingestion_latency_seconds": "double",
    "processing_lag_seconds": "double",
    "throughput_rps": "double",
    "file_count_per_partition": "bigint",
    "snapshot_count": "bigint",
    "compaction_lag_seconds": "double",
    "started_at": "timestamp",
    "ended_at": "timestamp",
}

_DOCUMENT_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in TELEMETRY_FIELDS.items()
)
_TABLE_SCHEMA = f"telemetry_file string, {_DOCUMENT_SCHEMA}"
_WHOLE_TEXT_JSON = FileFormat(
    "text",
    {"wholetext": "true", "pathGlobFilter": "*.json", "recursiveFileLookup": "true"},
)


@dataclass(frozen=True)
class RunMetrics:
    """Metrics that a job collects for a run. See `staleness_aggregates` for the definitions of latency and lag."""

    records_read: int
    records_ingested: int
    records_failed: int
    ingestion_latency_seconds: float
    processing_lag_seconds: float


def staleness_aggregates(source_time: str, ingested_at: datetime) -> dict[str, str]:
    """Return SQL aggregates for the mean (latency) and minimum (lag) row age at ingestion, defaulting to 0."""
    age_expr = seconds_between(source_time, literal(ingested_at))
    return {
        "ingestion_latency_seconds": f"coalesce(avg({age_expr}), 0D)",
        "processing_lag_seconds": f"coalesce(min({age_expr}), 0D)",
    }


def job_identity(job: Job) -> dict[str, str]:
    return {
        "job_id": job.job_id,
        "source_id": job.source.source_id,
        "dataset_id": job.source.dataset.dataset_id,
        "execution_mode": job.execution_mode,
    }


def write_telemetry(
    spark: SparkSession,
    job: Job,
    folders: JobFolders,
    metrics: RunMetrics,
    started_at: datetime,
    run_no: int = 1,
    busy_seconds: float | None = None,
) -> None:
    """Write telemetry for a run ending now. Reusing a run number overwrites its document, so retries count once.

    Throughput is computed over the whole run, or over `busy_seconds` to exclude time spent waiting for input.
    """
    ended_at = datetime.now(UTC)
    duration_seconds = (
        (ended_at - started_at).total_seconds()
        if busy_seconds is None
        else busy_seconds
    )
    document = {
        **dict.fromkeys(TELEMETRY_FIELDS),
        **job_identity(job),
        **vars(metrics),
        "throughput_rps": (
            metrics.records_ingested / duration_seconds if duration_seconds > 0 else 0.0
        ),
        "started_at": started_at,
        "ended_at": ended_at,
    }
    storage.write_document(
        spark, f"{folders.telemetry}/run-{run_no:09d}.json", document
    )


def read_telemetry(spark: SparkSession, path: str) -> DataFrame:
    """Read runs, each with its `telemetry_file`, from a `.parquet` table or a directory of JSON documents.

    A missing path returns an empty DataFrame. NaN and infinite metrics become null. Any file containing a single JSON
    object counts as a run, even if fields are missing; `unreadable_documents` lists the other files.
    """
    set_utc_timezone(spark)
    if not storage.exists(spark, path):
        return empty_table(spark, _TABLE_SCHEMA)
    if path.endswith(".parquet"):
        runs_df = PARQUET.read(spark, path, _TABLE_SCHEMA)
    else:
        run_expr = f"{parse_json_object('content', _DOCUMENT_SCHEMA, non_numeric_numbers=True)} AS run"
        documents_df = _WHOLE_TEXT_JSON.read(spark, path, "content string")
        parsed_df = documents_df.selectExpr(
            "_metadata.file_path AS telemetry_file", run_expr
        )
        runs_df = filter_without_pushdown(parsed_df, "run IS NOT NULL").selectExpr(
            "telemetry_file", "run.*"
        )
    exprs = {
        name: finite_or_null(name) if sql_type == "double" else name
        for name, sql_type in TELEMETRY_FIELDS.items()
    }
    return runs_df.selectExpr("telemetry_file", *alias_columns(exprs))


def unreadable_documents(runs_df: DataFrame) -> DataFrame:
    """Return the `telemetry_file` of each corrupt or empty document that `read_telemetry` skipped."""
    # Spark lists empty files but returns no rows for them. inputFiles() and _metadata format local URIs differently.
    paths = [
        path.replace(":///", ":/", 1)
        for path in runs_df.inputFiles()
        if path.endswith(".json")
    ]
    all_files_df = runs_df.sparkSession.createDataFrame(
        pa.table({"telemetry_file": pa.array(paths, pa.string())})
    )
    parsed_files_df = runs_df.selectExpr(
        "replace(telemetry_file, ':///', ':/') AS telemetry_file"
    )
    return all_files_df.join(parsed_files_df, "telemetry_file", "left_anti")
