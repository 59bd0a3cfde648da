"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardgate.catalog import Scenario, Source
from wardgate.execution import run_concurrently, short_lived_scratch, ensure_parallelism
from wardgate.operators.validation import ValidationResult, validate
from wardgate.sources.batches import BatchOutput
from wardgate.sources.csv_tables import MALFORMED_RECORD_SCHEMA
from wardgate.sources.error_reports import MissingColumnReport
from wardgate.sources.folders import JobFolders
from wardgate.sources.formats import CSV
from wardgate.sources.schemas import failed_schema
from wardgate.sources.tables import Extract
from wardgate.streaming.feeds import Feed, FeedReplay


class StreamJob(ABC):
    """Base class for jobs that process a stream in micro-batches.

    After a failure, Spark retries the micro-batch with the same batch id. Outputs are keyed by that id
    and skip batches that are already committed, which gives exactly-once semantics.
    """

    scenario = Scenario.STEADY

    def __init__(
        self, spark: SparkSession, source: Source, folders: JobFolders
    ) -> None:
        self.spark = spark
        self.source = source
        self.folders = folders
        self.malformed = BatchOutput(
            spark, folders.set_aside, MALFORMED_RECORD_SCHEMA, CSV
        )

    def start(
        self, stream: DataFrame | Feed | FeedReplay, **trigger: str | bool
    ) -> StreamingQuery:
        """Start a query on a feed or streaming DataFrame. Keyword arguments go to `DataStreamWriter.trigger`."""

        def fetch_and_process(batch_df: DataFrame, batch_id: int) -> None:
            if notifications := batch_df.collect():
                with short_lived_scratch(self.spark):
                    self._take(stream.fetch(notifications), batch_id)

        if isinstance(stream, DataFrame):
            writer = stream.writeStream.foreachBatch(self.process)
        else:
            writer = stream.notices(self.scenario).writeStream.foreachBatch(
                fetch_and_process
            )
        return (
            writer.option("checkpointLocation", self.folders.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def drain(self, feed: Feed | FeedReplay) -> None:
        """Process all available input, then stop."""
        self.start(feed, availableNow=True).awaitTermination()

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None: ...

    def _take(self, extract: Extract, batch_id: int) -> None:
        if extract.malformed is not None:
            self.malformed.append(batch_id, extract.malformed)
        self.process(extract.rows, batch_id)


class ValidatingStreamJob(StreamJob):
    """Validates each micro-batch once, passes the result to `_deliver` and quarantines the failed rows.

    A missing required column is reported once and does not cause any rows to fail.
    """

    # Names and SQL types of additional passthrough columns.
    _carried: ClassVar[Mapping[str, str]] = {}

    @property
    def quarantine(self) -> BatchOutput:
        columns = [
            *(f"{name} {sql_type}" for name, sql_type in self._carried.items()),
            failed_schema(self.source.contract),
        ]
        return BatchOutput(self.spark, self.folders.quarantine, ", ".join(columns), CSV)

    @property
    def error_report(self) -> MissingColumnReport:
        return MissingColumnReport(self.spark, self.source.contract, self.folders)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with validate(
            ensure_parallelism(batch_df), self.source.contract, list(self._carried)
        ).cached() as validated:
            self.error_report.record(validated.missing_columns)
            run_concurrently(
                self.spark,
                [
                    lambda: self._deliver(validated, batch_id),
                    lambda: self.quarantine.append(batch_id, validated.failed()),
                ],
            )

    @abstractmethod
    def _deliver(self, validated: ValidationResult, batch_id: int) -> None: ...
