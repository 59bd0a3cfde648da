"""Strict load of delivered CSV files that are subject to schema drift."""

from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wardgate.catalog import Job
from wardgate.execution import run_concurrently, summarize
from wardgate.functions.sql import let, literal, is_in
from wardgate.jobs.initial_load import report_load
from wardgate.operators.delivery_checks import (
    MALFORMED_SCHEMA,
    ORIGIN_COLUMNS,
    ValidatedDelivery,
    failed_record_schema,
)
from wardgate.operators.envelopes import wrap_in_envelopes, typed_envelope_schema
from wardgate.operators.validation import (
    ERROR_REPORT_SCHEMA,
    IS_ACCEPTED,
    IS_FAILED,
    ValidationResult,
    validate,
)
from wardgate.sources.archive import ENVELOPE_FIELDS
from wardgate.sources.deliveries import (
    parse_delivery_headers,
    parse_delivery_records,
    keep_first_chunks,
    undeclared_columns_expr,
)
from wardgate.sources.folders import JobFolders
from wardgate.sources.formats import CSV, TEXT
from wardgate.sources.telemetry import staleness_aggregates


@dataclass(frozen=True)
class DeliveryLoad:
    """Rejects files that are missing a required column and loads the rest with all their columns.

    Columns not declared in the contract do not fail validation and are passed through to the payload unchanged.
    A rerun overwrites all outputs.
    """

    spark: SparkSession
    job: Job
    output_root: str

    @property
    def folders(self) -> JobFolders:
        return JobFolders(self.output_root, self.job.job_id)

    def run(
        self, files: DataFrame, ingested_at: datetime | None = None
    ) -> dict[str, Any]:
        """Load a delivery table and return the run summary."""
        started_at = datetime.now(UTC)
        ingested_at = ingested_at or started_at
        contract = self.job.source.contract
        folders = self.folders
        headers_df = parse_delivery_headers(files, contract)
        loadable_df = headers_df.where("size(missing_columns) = 0")
        rejected_df = keep_first_chunks(headers_df).where("size(missing_columns) > 0")
        records_df = parse_delivery_records(
            loadable_df.select(*files.columns), contract, with_undeclared=True
        )
        passthrough_columns = [
            *ORIGIN_COLUMNS,
            "malformed",
            "record_text",
            "undeclared",
        ]
        with validate(records_df, contract, passthrough_columns).cached() as validated:
            delivery = ValidatedDelivery(loadable_df, validated)
            validated_records = delivery.records()
            outputs = [
                (
                    TEXT.gzipped(),
                    self._envelope_lines(validated_records, ingested_at),
                    folders.accepted,
                ),
                (CSV, validated_records.failed(), folders.quarantine),
                (CSV, delivery.malformed(), folders.set_aside),
                (CSV, rejected_df.select("file_name"), folders.rejected),
                (
                    CSV,
                    self._errors(validated_records, rejected_df),
                    folders.error_report,
                ),
            ]
            writes = [
                partial(file_format.write, df, path, "overwrite")
                for file_format, df, path in outputs
            ]
            metrics, *_ = run_concurrently(
                self.spark,
                [partial(self._measure, validated, loadable_df, ingested_at), *writes],
            )
        counts = {
            "refused_files": self.refused_files().count(),
            "error_count": self.error_report().count(),
        }
        return report_load(self.spark, self.job, folders, metrics | counts, started_at)

    def envelopes(self) -> DataFrame:
        """Read the envelopes with their `file_name` and an `undeclared` map of payload fields not in the contract."""
        source = self.job.source
        payload_expr = "from_json(line, 'payload map<string, string>').payload"
        parsed_df = TEXT.read(
            self.spark, self.folders.accepted, "line string"
        ).selectExpr(
            f"from_json(line, {literal(f'file_name string, {typed_envelope_schema(source)}')}) AS envelope",
            f"map_filter({payload_expr}, (name, value) -> NOT {is_in('name', source.contract.columns)}) AS undeclared",
        )
        return parsed_df.selectExpr("inline(array(envelope))", "undeclared")

    def quarantined(self) -> DataFrame:
        return CSV.read(
            self.spark,
            self.folders.quarantine,
            failed_record_schema(self.job.source.contract),
        )

    def malformed(self) -> DataFrame:
        return CSV.read(self.spark, self.folders.set_aside, MALFORMED_SCHEMA)

    def refused_files(self) -> DataFrame:
        return CSV.read(self.spark, self.folders.rejected, "file_name string")

    def error_report(self) -> DataFrame:
        schema = f"file_name string, record_no int, {ERROR_REPORT_SCHEMA}"
        return CSV.read(self.spark, self.folders.error_report, schema)

    def _envelope_lines(
        self, validated: ValidationResult, ingested_at: datetime
    ) -> DataFrame:
        """Serialize accepted rows as JSON envelopes. Undeclared fields vary by row, so they are appended as text."""
        passthrough_columns = "file_name", "undeclared"
        accepted_df = replace(validated, carried=passthrough_columns).accepted()
        envelopes_df = wrap_in_envelopes(
            accepted_df, self.job.source, "SNAPSHOT", ingested_at, passthrough_columns
        )
        fields = ", ".join(["file_name", *ENVELOPE_FIELDS, "payload"])
        base_json = f"to_json(struct({fields}), map('ignoreNullFields', 'false'))"
        full_json = "concat(left(line, length(line) - 2), ',', substring(to_json(undeclared), 2), '}')"
        return envelopes_df.selectExpr(
            let("line", base_json, f"IF(size(undeclared) = 0, line, {full_json})")
            + " AS line"
        )

    def _errors(self, validated: ValidationResult, rejected_df: DataFrame) -> DataFrame:
        missing_df = rejected_df.selectExpr(
            "file_name", "explode(missing_columns) AS column_name"
        ).selectExpr(
            "*",
            "'missing_column' AS error_type",
            "concat('The file lacks column ', column_name, '.') AS message",
        )
        return validated.error_report(*self.job.source.key_columns).unionByName(
            missing_df, allowMissingColumns=True
        )

    def _measure(
        self, validated: ValidationResult, loadable_df: DataFrame, ingested_at: datetime
    ) -> dict[str, Any]:
        source = self.job.source
        is_accepted = f"NOT malformed AND {IS_ACCEPTED}"
        metrics = summarize(
            validated.rows,
            records_total_input="count(*)",
            records_ingested=f"count_if({is_accepted})",
            records_quarantined=f"count_if(NOT malformed AND {IS_FAILED})",
            malformed_records="count_if(malformed)",
            records_failed=f"count_if(NOT ({is_accepted}))",
            **staleness_aggregates(
                f"IF({is_accepted}, {validated.time_value(source.watermark_column)}, NULL)",
                ingested_at,
            ),
        )
        undeclared_df = loadable_df.selectExpr(
            f"explode({undeclared_columns_expr(source.contract)}) AS name"
        )
        return metrics | summarize(
            undeclared_df, undeclared_columns="sort_array(collect_set(name))"
        )
