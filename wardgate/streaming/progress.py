"""Track streaming ingestion progress by producer batch."""

from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame

from wardgate.operators.ordering import OrderedRows, RunningAggregate
from wardgate.operators.rows import aggregate
from wardgate.operators.validation import IS_ACCEPTED, IS_FAILED, ValidationResult
from wardgate.sources.batches import MergedTable
from wardgate.streaming.ingest import StreamIngestion

_COUNT_AGGREGATES = {
    "records_read": "count(*)",
    "records_ingested": f"count_if({IS_ACCEPTED})",
    "records_failed": f"count_if({IS_FAILED})",
}


class TrackedIngestion(StreamIngestion):
    """Ingests rows tagged with a producer `batch_no` and maintains a table of record counts per producer batch.

    A micro-batch may contain many producer batches or part of one, so its counts are added to the stored totals.
    """

    _carried: ClassVar[Mapping[str, str]] = {"batch_no": "bigint"}

    @property
    def table(self) -> MergedTable:
        schema = ", ".join(
            f"{name} bigint" for name in ["batch_no", *_COUNT_AGGREGATES]
        )
        sum_exprs = {name: f"sum({name})" for name in _COUNT_AGGREGATES}
        return MergedTable(
            self.spark,
            self.folders.table,
            schema,
            lambda df: aggregate(df, ["batch_no"], **sum_exprs),
        )

    def producer_progress(self) -> DataFrame:
        """Return each producer batch's record counts, with running totals that include that batch."""
        batches = OrderedRows.of(self.table.read(), [], ["batch_no"]).with_running(
            ingested_before=RunningAggregate("sum", "records_ingested"),
            failed_before=RunningAggregate("sum", "records_failed"),
        )
        return batches.rows.selectExpr(
            "batch_no",
            *_COUNT_AGGREGATES,
            "ingested_before + records_ingested AS total_ingested",
            "failed_before + records_failed AS total_failed",
        )

    def _deliver(self, validated: ValidationResult, batch_id: int) -> None:
        super()._deliver(validated, batch_id)
        self.table.merge(
            batch_id, aggregate(validated.rows, ["batch_no"], **_COUNT_AGGREGATES)
        )
