"""Timestamp-based change data capture using a high watermark."""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardgate.execution import run_concurrently, summarize
from wardgate.functions.parsing import as_time
from wardgate.functions.sql import literal, quoted
from wardgate.functions.times import format_iso_timestamp
from wardgate.jobs.capture import Capture, CaptureRun
from wardgate.operators.change_events import event_schema, rows_to_changes
from wardgate.operators.ordering import number_rows
from wardgate.operators.validation import (
    IS_ACCEPTED,
    IS_FAILED,
    ValidationResult,
    validate,
)
from wardgate.sources.csv_tables import MALFORMED_RECORD_SCHEMA
from wardgate.sources.formats import CSV
from wardgate.sources.schemas import accepted_schema, failed_schema
from wardgate.sources.tables import Extract, read_extract
from wardgate.sources.telemetry import staleness_aggregates


class TimestampCapture(Capture):
    """Emits an UPDATE for every accepted row with a timestamp strictly after the saved watermark.

    Without a watermark, every row is a candidate. Only accepted rows advance the watermark, so failed rows
    newer than it are revalidated on the next run. This strategy cannot detect deletes or late-arriving rows
    behind the watermark; `operators.watermarks` and `operators.versions` measure those missed changes.
    """

    @property
    def delivery_order(self) -> str:
        return f"unix_micros({as_time(quoted(self.source.watermark_column))})"

    def read_input(self, data_dir: str) -> Extract:
        return read_extract(self.spark, data_dir, self.source)

    def malformed(self) -> DataFrame:
        """Return the CSV records from the last run that had too many fields.

        They have no timestamp to filter on, so every run reports them again.
        """
        return CSV.read_if_present(
            self.spark, self.folders.set_aside, MALFORMED_RECORD_SCHEMA
        )

    @property
    def _order_column(self) -> str:
        return self.source.watermark_column

    @property
    def _event_schema(self) -> str:
        return event_schema(accepted_schema(self.source.contract))

    @property
    def _quarantine_schema(self) -> str:
        return failed_schema(self.source.contract)

    def _capture(self, extract: Extract, run: CaptureRun) -> dict[str, Any]:
        watermark = run.checkpoint.last_watermark
        first_offset = run.checkpoint.next_event_offset
        with validate(
            self._candidates(extract.rows, watermark), self.source.contract
        ).cached() as validated:
            self.error_report.record(validated.missing_columns)
            emitted_time_expr = f"IF({IS_ACCEPTED}, {validated.time_value(self.source.watermark_column)}, NULL)"
            emitted_count_expr = f"count_if({IS_ACCEPTED})"
            metrics = summarize(
                validated.rows.selectExpr(
                    "_error_count", f"{emitted_time_expr} AS emitted_time"
                ),
                rows_read="count(*)",
                updates=emitted_count_expr,
                events_emitted=emitted_count_expr,
                quarantined=f"count_if({IS_FAILED})",
                new_offset=f"{first_offset} + {emitted_count_expr} - 1",
                new_watermark=f"coalesce({format_iso_timestamp('max(emitted_time)')}, {literal(watermark)})",
                **staleness_aggregates("emitted_time", run.captured_at),
            )
            if metrics["rows_read"]:
                build_changes = partial(
                    self._changes,
                    validated,
                    first_offset,
                    metrics["events_emitted"] > 0,
                )
                writes = [
                    lambda: self._write_events(run, build_changes()),
                    lambda: self._write_if_any(
                        self._quarantine, run, metrics["quarantined"], validated.failed
                    ),
                ]
                run_concurrently(self.spark, writes)
        if extract.malformed is not None:
            CSV.write(extract.malformed, self.folders.set_aside, "overwrite")
            metrics["malformed_records"] = self.malformed().count()
        return metrics

    def _candidates(self, df: DataFrame, watermark: str | None) -> DataFrame:
        column_name = self.source.watermark_column
        column_expr = quoted(column_name)
        watermark_expr = f"timestamp({literal(watermark)})"
        if watermark is not None:
            df = df.where(
                f"({_watermark_pushdown_filter(column_expr, watermark_expr)}) AND {as_time(column_expr)} > {watermark_expr}"
            )
        if self.source.contract.coerces:
            return df
        # Null out unparseable timestamps: these rows must not become events, even if their policy would accept them.
        return df.withColumn(
            column_name,
            F.expr(f"IF({as_time(column_expr)} IS NULL, NULL, {column_expr})"),
        )

    def _changes(
        self, validated: ValidationResult, first_offset: int, has_events: bool
    ) -> DataFrame:
        accepted = validated.accepted()
        if has_events:
            sort_keys = [
                validated.time_value(self.source.watermark_column),
                *map(quoted, accepted.columns),
            ]
            numbered = number_rows(
                accepted,
                [F.expr(column) for column in sort_keys],
                "_offset",
                first_offset,
            )
        else:
            numbered = accepted.limit(0).selectExpr("*", "0L AS _offset")
        return rows_to_changes(numbered, "UPDATE", carry=["_offset"]).withColumnRenamed(
            "_offset", "offset"
        )


def _watermark_pushdown_filter(column_expr: str, watermark_expr: str) -> str:
    """Build a predicate on the raw string that is pushed down to the scan to avoid parsing old rows.

    In any time zone, a later timestamp is dated no earlier than the day before the watermark. Padded strings
    sort before or after the digits, so they pass the filter.
    """
    return f"{column_expr} >= date_format({watermark_expr} - INTERVAL 1 DAY, 'yyyy-MM-dd') OR {column_expr} < '0'"
