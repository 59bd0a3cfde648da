"""Initial load of a full extract."""

from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wardgate import storage
from wardgate.catalog import Catalog, Job, JobKind, Policy
from wardgate.execution import (
    cached,
    run_concurrently,
    empty_table,
    observe_metrics,
    ensure_parallelism,
)
from wardgate.operators.envelopes import wrap_in_envelopes, typed_envelope_schema
from wardgate.operators.rows import filter_without_pushdown
from wardgate.operators.validation import (
    ERROR_REPORT_SCHEMA,
    IS_ACCEPTED,
    IS_FAILED,
    ValidationResult,
    require_columns,
    validate,
)
from wardgate.sources.csv_tables import MALFORMED_RECORD_SCHEMA
from wardgate.sources.folders import JobFolders
from wardgate.sources.formats import CSV, ENVELOPE_LINES
from wardgate.sources.schemas import failed_schema
from wardgate.sources.tables import Extract, read_extract
from wardgate.sources.telemetry import (
    RunMetrics,
    job_identity,
    staleness_aggregates,
    write_telemetry,
)


@dataclass(frozen=True)
class InitialLoad:
    """Validates an extract and writes envelopes, failed rows, an error report and run metrics.

    A rerun overwrites all outputs.
    """

    spark: SparkSession
    job: Job
    output_root: str

    @property
    def folders(self) -> JobFolders:
        return JobFolders(self.output_root, self.job.job_id)

    def run(
        self,
        given: DataFrame | Extract,
        ingested_at: datetime | None = None,
        strict: bool = False,
    ) -> dict[str, Any]:
        """Load the extract and return the run summary. If `strict`, a missing required column fails the load."""
        started_at = datetime.now(UTC)
        extract = Extract.of(given)
        source = self.job.source
        if strict:
            require_columns(extract.rows, source, source.contract.required_columns)
        validated = validate(ensure_parallelism(extract.rows), source.contract)
        writes = [
            partial(self._write_envelopes, validated, ingested_at or started_at),
            partial(self._write_failures, validated),
            partial(self._write_malformed, extract.malformed),
        ]
        metrics, _, malformed_count = run_concurrently(self.spark, writes)
        exclusions = {
            "malformed_records": malformed_count,
            "undeclared_columns": list(extract.undeclared_columns),
        }
        return report_load(
            self.spark, self.job, self.folders, {**metrics, **exclusions}, started_at
        )

    def envelopes(self) -> DataFrame:
        schema = typed_envelope_schema(self.job.source)
        return ENVELOPE_LINES.read(
            self.spark, self.folders.accepted, schema, recursiveFileLookup="true"
        )

    def quarantined(self) -> DataFrame:
        return CSV.read_if_present(
            self.spark, self.folders.quarantine, failed_schema(self.job.source.contract)
        )

    def rejected(self) -> DataFrame:
        return CSV.read_if_present(
            self.spark, self.folders.rejected, failed_schema(self.job.source.contract)
        )

    def malformed(self) -> DataFrame:
        return CSV.read_if_present(
            self.spark, self.folders.set_aside, MALFORMED_RECORD_SCHEMA
        )

    def error_report(self) -> DataFrame:
        return CSV.read(self.spark, self.folders.error_report, ERROR_REPORT_SCHEMA)

    @property
    def _rejects(self) -> bool:
        return self.job.source.contract.policy is Policy.REJECT

    def _write_envelopes(
        self, validated: ValidationResult, ingested_at: datetime
    ) -> dict[str, Any]:
        """Write the accepted rows and collect metrics over all rows in the same pass."""
        source = self.job.source
        failed_count_expr = f"count_if({IS_FAILED})"
        source_time_expr = (
            f"IF({IS_ACCEPTED}, {validated.time_value(source.watermark_column)}, NULL)"
        )
        observed_df, observation = observe_metrics(
            validated.rows.selectExpr(
                "* EXCEPT (_raw)", f"{source_time_expr} AS _source_time"
            ),
            records_total_input="count(*)",
            records_ingested=f"count_if({IS_ACCEPTED})",
            records_quarantined="0" if self._rejects else failed_count_expr,
            records_rejected=failed_count_expr if self._rejects else "0",
            records_failed=failed_count_expr,
            error_count=f"coalesce(sum(_error_count), 0) + {len(validated.missing_columns)}",
            **staleness_aggregates("_source_time", ingested_at),
        )
        envelopes_df = wrap_in_envelopes(
            replace(validated, rows=observed_df).accepted(),
            source,
            "SNAPSHOT",
            ingested_at,
        )
        ENVELOPE_LINES.write(envelopes_df, self.folders.accepted, "overwrite")
        return observation.get

    def _write_failures(self, validated: ValidationResult) -> None:
        """Write the failed rows and the error report. Only failed rows are cached, as both outputs derive from them."""
        target_path, unused_path = self.folders.quarantine, self.folders.rejected
        if self._rejects:
            target_path, unused_path = unused_path, target_path
        self._empty_if_present(unused_path, failed_schema(self.job.source.contract))
        with cached(filter_without_pushdown(validated.rows, IS_FAILED)) as failed_df:
            failures = replace(validated, rows=failed_df)
            key_columns = self.job.source.key_columns
            writes = [
                lambda: CSV.write(failures.failed(), target_path, "overwrite"),
                lambda: CSV.write(
                    failures.error_report(*key_columns),
                    self.folders.error_report,
                    "overwrite",
                ),
            ]
            run_concurrently(self.spark, writes)

    def _write_malformed(self, malformed_df: DataFrame | None) -> int:
        if malformed_df is None:
            self._empty_if_present(self.folders.set_aside, MALFORMED_RECORD_SCHEMA)
            return 0
        CSV.write(malformed_df, self.folders.set_aside, "overwrite")
        return self.malformed().count()

    def _empty_if_present(self, path: str, schema: str) -> None:
        """Truncate the output if it exists, so no stale rows remain from a previous run."""
        if storage.exists(self.spark, path):
            CSV.write(empty_table(self.spark, schema), path, "overwrite")


def report_load(
    spark: SparkSession,
    job: Job,
    folders: JobFolders,
    metrics: dict[str, Any],
    started_at: datetime,
) -> dict[str, Any]:
    """Write a load's telemetry, then write and return its summary."""
    run_metrics = RunMetrics(
        metrics["records_total_input"],
        metrics["records_ingested"],
        metrics["records_failed"],
        metrics["ingestion_latency_seconds"],
        metrics["processing_lag_seconds"],
    )
    write_telemetry(spark, job, folders, run_metrics, started_at)
    summary = {
        **job_identity(job),
        "source_type": job.source.source_type,
        "change_capture_mode": job.source.change_capture_mode,
        **metrics,
        "finished_at": datetime.now(UTC),
    }
    storage.write_document(spark, folders.summary, summary)
    return summary


def load_all_sources(
    spark: SparkSession,
    catalog: Catalog,
    data_dir: str,
    output_root: str,
    ingested_at: datetime | None = None,
    strict: bool = False,
) -> list[dict[str, Any]]:
    """Run the catalog's initial loads concurrently. A missing input fails before anything is written."""
    loads = []
    for job in catalog.regular_jobs(JobKind.INITIAL_LOAD):
        extract = read_extract(spark, data_dir, job.source)
        loads.append(
            partial(
                InitialLoad(spark, job, output_root).run, extract, ingested_at, strict
            )
        )
    return run_concurrently(spark, loads)
