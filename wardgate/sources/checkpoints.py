"""Checkpoints for change data capture (CDC) jobs."""

import re
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import SparkSession

from wardgate import storage
from wardgate.sources.change_logs import NO_OFFSET

_ISO_TIMESTAMP_PATTERN = re.compile(
    r"\+?\d{4,5}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?\+00:00"
)


@dataclass(frozen=True)
class Checkpoint:
    """A job's read and publish progress. The defaults represent a job that has not processed anything.

    `run_no` counts all runs, and `batch_no` counts those with data to write. The watermark is an ISO string
    parsed only by Spark, since a valid timestamp may fall in UTC year 0 or 10000, outside Python's datetime range.
    """

    run_no: int = 0
    batch_no: int = 0
    next_event_offset: int = 0
    last_offset: int = NO_OFFSET
    last_watermark: str | None = None
    delivery_id: str | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self | None:
        """Return the saved checkpoint, or None if it is missing or unreadable."""
        document = storage.read_json_document(spark, path)
        try:
            watermark = document["last_watermark"]
            return cls(
                run_no=int(document["run_no"]),
                batch_no=int(document["batch_no"]),
                next_event_offset=int(document["next_event_offset"]),
                last_offset=int(document["last_offset"]),
                last_watermark=(
                    None
                    if watermark is None
                    else _ISO_TIMESTAMP_PATTERN.fullmatch(watermark)[0]
                ),
                delivery_id=document["delivery_id"],
            )
        except (KeyError, TypeError, ValueError):
            return None

    def save(self, spark: SparkSession, path: str) -> None:
        storage.replace_document(
            spark, path, {**asdict(self), "saved_at": datetime.now(UTC)}
        )
