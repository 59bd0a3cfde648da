"""Input-level error reports for jobs that process the same input repeatedly."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wardgate.catalog import Contract
from wardgate.operators.validation import ERROR_REPORT_SCHEMA, missing_column_errors
from wardgate.sources.batches import BatchOutput
from wardgate.sources.folders import JobFolders
from wardgate.sources.formats import CSV


class MissingColumnReport:
    """A report with one error per missing required column, deduplicated across batches and runs."""

    def __init__(
        self, spark: SparkSession, contract: Contract, folders: JobFolders
    ) -> None:
        self._columns = contract.columns
        self._errors = BatchOutput(
            spark, folders.error_report, ERROR_REPORT_SCHEMA, CSV
        )

    def record(self, missing_columns: Iterable[str]) -> None:
        """Write each column's error only once, using the column's index in the contract as the batch id."""
        for name in missing_columns:
            self._errors.append(
                self._columns.index(name),
                missing_column_errors(self._errors.spark, [name]),
            )

    def read(self) -> DataFrame:
        return self._errors.read().drop("batch_id")
