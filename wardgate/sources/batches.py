"""Outputs with atomic, idempotent batch writes."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardgate import storage
from wardgate.errors import ConfigurationError
from wardgate.execution import empty_table
from wardgate.sources.formats import PARQUET, FileFormat

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_SUCCESS_MARKER_PATTERN = re.compile(r"/batch_id=(-?\d+)/_SUCCESS$")


@dataclass(frozen=True)
class BatchOutput:
    """An append-only output in which each batch becomes visible atomically and is never duplicated.

    Each batch has its own partition directory and is visible once Spark has committed the write and created
    the `_SUCCESS` marker. This needs no atomic rename, so it also works on object stores.
    """

    spark: SparkSession
    path: str
    schema: str
    file_format: FileFormat = PARQUET

    def append(self, batch_id: int, rows: DataFrame) -> bool:
        """Write a batch unless it is already committed, and return whether it was written."""
        if self.has(batch_id):
            return False
        self.replace(batch_id, rows)
        return True

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Write a batch, overwriting any earlier attempt."""
        self.file_format.write(
            rows, self._folder(batch_id), "overwrite", **SUCCESS_MARKER_OPTIONS
        )

    def has(self, batch_id: int) -> bool:
        return storage.exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS")

    def batch_ids(self) -> list[int]:
        markers = storage.glob(self.spark, f"{self.path}/batch_id=*/_SUCCESS")
        return sorted(
            int(_SUCCESS_MARKER_PATTERN.search(marker).group(1)) for marker in markers
        )

    def read(self, batch_ids: list[int] | None = None) -> DataFrame:
        """Read the given batches (all committed batches by default) with a `batch_id` column."""
        schema = f"{self.schema}, batch_id bigint"
        folders = [
            self._folder(batch_id)
            for batch_id in (self.batch_ids() if batch_ids is None else batch_ids)
        ]
        if not folders:
            return empty_table(self.spark, schema)
        return self.file_format.read(self.spark, folders, schema, basePath=self.path)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"


class MergedTable:
    """A merge-on-read table that applies each batch of changes atomically and at most once.

    `reconcile` reduces any mix of stored rows and changes to the table's current rows, for example the
    latest row per key. Its result must not depend on how the input is batched.

    A merge writes only the reconciled batch, so its cost scales with the batch rather than the table. Reads
    reconcile the latest snapshot with subsequent batches. After `snapshot_every` batches, or on request, these
    are compacted into a new snapshot, and older snapshots and batches are no longer read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        reconcile: Callable[[DataFrame], DataFrame],
        snapshot_every: int = 32,
    ) -> None:
        self._snapshots = BatchOutput(spark, f"{path}/snapshots", schema)
        self._changes = BatchOutput(spark, f"{path}/changes", schema)
        self._reconcile = reconcile
        self._snapshot_every = snapshot_every

    def batch_ids(self) -> list[int]:
        """Return the ids of all merged batches in ascending order."""
        return sorted({*self._snapshots.batch_ids(), *self._changes.batch_ids()})

    def merge(self, batch_id: int, changes: DataFrame) -> bool:
        """Merge a batch and return whether it was new. A new batch's id must exceed the latest snapshot's id."""
        if self._changes.has(batch_id):
            return False
        snapshot_ids, pending_ids = self._live_batches()
        if snapshot_ids and batch_id <= snapshot_ids[0]:
            raise ConfigurationError(
                f"Batch id {batch_id} is not beyond the snapshot at {snapshot_ids[0]}"
            )
        self._changes.append(batch_id, self._reconcile(changes))
        if len(pending_ids) + 1 >= self._snapshot_every:
            self.snapshot()
        return True

    def snapshot(self) -> None:
        """Compact the table into a plain Parquet snapshot that needs no reconciliation on read."""
        _, pending_ids = self._live_batches()
        if pending_ids:
            self._snapshots.append(pending_ids[-1], self.read())

    def read(self) -> DataFrame:
        snapshot_ids, pending_ids = self._live_batches()
        df = (
            self._snapshots.read(snapshot_ids)
            .unionByName(self._changes.read(pending_ids))
            .drop("batch_id")
        )
        return self._reconcile(df) if len(snapshot_ids + pending_ids) > 1 else df

    def _live_batches(self) -> tuple[list[int], list[int]]:
        snapshot_ids = self._snapshots.batch_ids()[-1:]
        change_ids = self._changes.batch_ids()
        return snapshot_ids, [
            batch_id
            for batch_id in change_ids
            if not snapshot_ids or batch_id > snapshot_ids[0]
        ]
