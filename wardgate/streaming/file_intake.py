"""Streaming ingestion of delivered CSV files."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardgate.catalog import Source
from wardgate.execution import run_concurrently
from wardgate.operators.delivery_checks import (
    LEDGER_SCHEMA,
    MALFORMED_SCHEMA,
    validate_delivery,
    failed_record_schema,
)
from wardgate.operators.envelopes import wrap_in_envelopes, typed_envelope_schema
from wardgate.sources.batches import BatchOutput
from wardgate.sources.folders import JobFolders
from wardgate.sources.formats import CSV, ENVELOPE_LINES
from wardgate.streaming.base import StreamJob


class FileIntake(StreamJob):
    """Ingests a stream of delivery rows, one per file, and records a summary of each file in an audit ledger."""

    def __init__(
        self, spark: SparkSession, source: Source, folders: JobFolders
    ) -> None:
        super().__init__(spark, source, folders)
        envelope_schema = f"{typed_envelope_schema(source)}, file_name string"
        self.envelopes = BatchOutput(
            spark, folders.accepted, envelope_schema, ENVELOPE_LINES
        )
        self.quarantine = BatchOutput(
            spark, folders.quarantine, failed_record_schema(source.contract), CSV
        )
        self.malformed = BatchOutput(spark, folders.set_aside, MALFORMED_SCHEMA, CSV)
        self.ledger = BatchOutput(spark, folders.table, LEDGER_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with validate_delivery(batch_df, self.source.contract).cached() as delivery:
            records = delivery.records()
            envelopes_df = wrap_in_envelopes(
                records.accepted(),
                self.source,
                "INSERT",
                datetime.now(UTC),
                carry=["file_name"],
            )
            self.envelopes.append(batch_id, envelopes_df)
            outputs = [
                (self.quarantine, records.failed()),
                (self.malformed, delivery.malformed()),
                (self.ledger, delivery.ledger()),
            ]
            run_concurrently(
                self.spark,
                [partial(output.append, batch_id, df) for output, df in outputs],
            )

    def missing_column_report(self) -> DataFrame:
        """Return one error row for each required column missing from each file's header."""
        return self.ledger.read().selectExpr(
            "file_name",
            "explode(missing_columns) AS column_name",
            "'missing_column' AS error_type",
        )
