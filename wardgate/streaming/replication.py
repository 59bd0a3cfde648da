"""Apply a streaming trigger log to a replica."""

from pyspark.sql import DataFrame

from wardgate.jobs.replica import Replica
from wardgate.sources.change_logs import parse_trigger_log
from wardgate.streaming.base import StreamJob


class StreamReplication(StreamJob):
    """Merges each micro-batch of trigger log entries, which may be duplicated and out of order."""

    @property
    def replica(self) -> Replica:
        return Replica(self.spark, self.source, self.folders)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.replica.apply(batch_id, parse_trigger_log(batch))
