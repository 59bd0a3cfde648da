"""Change data capture (CDC) from a trigger log or a write-ahead log."""

import json
from abc import abstractmethod
from functools import partial
from itertools import accumulate
from typing import Any, ClassVar

from pyspark.sql import DataFrame, Observation

from wardgate.execution import run_concurrently, observe_metrics
from wardgate.functions.sql import flatten_struct, literal, named_struct, is_in, quoted
from wardgate.jobs.capture import Capture, CaptureRun
from wardgate.operators.change_events import event_schema
from wardgate.operators.changes import IS_QUARANTINED, validate_after_images
from wardgate.operators.rows import aggregate
from wardgate.sources.batches import BatchOutput
from wardgate.sources.change_logs import (
    ENTRY_COLUMNS,
    IS_VALID_OPERATION,
    entry_schema,
    parse_trigger_log,
    wal_entries,
    deduplicate_entries,
)
from wardgate.sources.schemas import failed_schema, raw_schema
from wardgate.sources.tables import Extract, read_table
from wardgate.sources.telemetry import staleness_aggregates

# Consecutive trigger log offsets per block. A single task assigns the event offsets for each block.
_BLOCK_OFFSETS = 2**20


class ChangeLogCapture(Capture):
    """Emits one event, with raw before and after images, for every valid entry after the checkpointed offset.

    An entry whose after image violates the data contract is still emitted, since consumers must see every
    change. Its event is flagged `quarantined` and the image is copied to the quarantine. An entry with an
    unknown operation goes to the dead-letter output.

    The images are shuffled once and written once, as the events. Metrics are collected during that write.
    """

    _further_figures: ClassVar[dict[str, str]] = {}

    def read_input(self, data_dir: str) -> Extract:
        return Extract(read_table(self.spark, data_dir, self.job.input_table))

    def invalid_entries(self) -> DataFrame:
        return self._published(self._set_aside)

    @abstractmethod
    def _entries(self, log_df: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _numbered(self, entries: DataFrame, first_offset: int) -> DataFrame | None:
        """Deduplicate the entries and assign each its event `offset`. Return None if there are no entries."""

    @abstractmethod
    def _changes(self, entries: DataFrame) -> DataFrame: ...

    @property
    def _order_column(self) -> str:
        return self.delivery_order

    @property
    def _set_aside(self) -> BatchOutput:
        return BatchOutput(
            self.spark, self.folders.set_aside, entry_schema(self.source)
        )

    @property
    def _quarantine_schema(self) -> str:
        return f"log_offset bigint, {failed_schema(self.source.contract)}"

    def _capture(self, extract: Extract, run: CaptureRun) -> dict[str, Any]:
        contract = self.source.contract
        new_entries_df = self._entries(extract.rows).where(
            f"log_offset > {literal(run.checkpoint.last_offset)}"
        )
        image_columns = new_entries_df.schema["after"].dataType.names
        self.error_report.record(
            name for name in contract.required_columns if name not in image_columns
        )
        numbered_df = self._numbered(new_entries_df, run.checkpoint.next_event_offset)
        if numbered_df is None:
            return {}
        validated_df = validate_after_images(numbered_df, contract).drop("state")
        observed_df, observation = self._counted(
            run, validated_df.selectExpr("*", f"{IS_QUARANTINED} AS quarantined")
        )
        self._write_events(run, self._changes(observed_df.where(IS_VALID_OPERATION)))
        metrics = observation.get
        invalid_count = metrics["rows_read"] - metrics["events_emitted"]
        get_quarantined_images = partial(self._bad_images, run, image_columns)
        writes = [
            lambda: self._write_if_any(
                self._quarantine, run, metrics["quarantined"], get_quarantined_images
            ),
            lambda: self._write_if_any(
                self._set_aside,
                run,
                invalid_count,
                lambda: _invalid_entries(new_entries_df),
            ),
        ]
        run_concurrently(self.spark, writes)
        return metrics

    def _counted(
        self, run: CaptureRun, entries: DataFrame
    ) -> tuple[DataFrame, Observation]:
        return observe_metrics(
            entries,
            rows_read="count(*)",
            inserts="count_if(operation = 'INSERT')",
            updates="count_if(operation = 'UPDATE')",
            deletes="count_if(operation = 'DELETE')",
            events_emitted=f"count_if({IS_VALID_OPERATION})",
            quarantined="count_if(quarantined)",
            new_offset="max(log_offset)",
            **staleness_aggregates(
                f"IF({IS_VALID_OPERATION}, changed_at, NULL)", run.captured_at
            ),
            **self._further_figures,
        )

    def _bad_images(self, run: CaptureRun, image_columns: list[str]) -> DataFrame:
        """Return the after images of the run's quarantined events, with their validation errors."""
        contract = self.source.contract
        logged_image = named_struct(
            {
                name: f"after.{quoted(name)}"
                for name in contract.columns
                if name in image_columns
            }
        )
        quarantined_df = self._events.read([run.batch_no]).where("quarantined")
        images_df = quarantined_df.selectExpr(
            f"{self._order_column} AS log_offset",
            "operation",
            "after AS stored",
            f"{logged_image} AS after",
        )
        columns = flatten_struct("stored", contract.columns)
        return validate_after_images(images_df, contract).selectExpr(
            "log_offset", *columns, "after_errors AS errors"
        )


def _invalid_entries(entries: DataFrame) -> DataFrame:
    return deduplicate_entries(entries.where(f"NOT {IS_VALID_OPERATION}")).selectExpr(
        *ENTRY_COLUMNS
    )


class TriggerCapture(ChangeLogCapture):
    """Captures changes from a trigger log. Event offsets start at 0 and are contiguous across runs."""

    delivery_order = "trigger_offset"

    @property
    def _event_schema(self) -> str:
        extra_fields = "trigger_offset bigint, record_id string, trigger_timestamp timestamp, quarantined boolean"
        return f"{event_schema(raw_schema(self.source.contract))}, {extra_fields}"

    def _entries(self, log_df: DataFrame) -> DataFrame:
        return parse_trigger_log(log_df)

    def _numbered(self, entries: DataFrame, first_offset: int) -> DataFrame | None:
        """Deduplicate the entries and assign event offsets.

        Per-block event counts are computed up front from the log offsets, so both steps share one shuffle.
        """
        bucketed_df = entries.selectExpr(
            "*", f"log_offset DIV {_BLOCK_OFFSETS} AS block"
        )
        event_count_expr = f"count(DISTINCT IF({IS_VALID_OPERATION}, log_offset, NULL))"
        blocks = sorted(
            aggregate(
                bucketed_df, ["block"], rows="count(*)", events=event_count_expr
            ).collect()
        )
        if not blocks:
            return None
        start_offsets = accumulate(
            (block.events for block in blocks[:-1]), initial=first_offset
        )
        starts_json = json.dumps(
            {
                block.block: start
                for block, start in zip(blocks, start_offsets, strict=True)
            }
        )
        # Deduplicate skewed blocks first, since their duplicates would make them too large for a single task.
        is_skewed = is_in(
            "block",
            [block.block for block in blocks if block.rows > 2 * _BLOCK_OFFSETS],
        )
        bucketed_df = bucketed_df.where(f"NOT {is_skewed}").unionByName(
            deduplicate_entries(bucketed_df.where(is_skewed))
        )
        window_spec = "PARTITION BY block ORDER BY log_offset"
        deduplicated_df = bucketed_df.selectExpr(
            "*", f"lag(log_offset) OVER ({window_spec}) AS previous"
        ).where("NOT previous <=> log_offset")
        start_expr = f"IF(previous IS NULL, from_json({literal(starts_json)}, 'map<string, bigint>')[string(block)], 0)"
        offset_expr = f"sum({start_expr} + int({IS_VALID_OPERATION})) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) - 1"
        return deduplicated_df.selectExpr(*entries.columns, f"{offset_expr} AS offset")

    def _changes(self, entries: DataFrame) -> DataFrame:
        return entries.selectExpr(
            "operation",
            "offset",
            "before",
            "after",
            "log_offset AS trigger_offset",
            "record_id",
            "changed_at AS trigger_timestamp",
            "quarantined",
        )


class WalCapture(ChangeLogCapture):
    """Captures changes to one table from a write-ahead log. An event's offset is its log position."""

    delivery_order = "log_position"
    _further_figures: ClassVar[dict[str, str]] = {
        "last_txn_id": "max_by(txn_id, log_offset)"
    }

    @property
    def _event_schema(self) -> str:
        extra_fields = (
            "log_position bigint, txn_id string, table_name string, record_id string, "
            "committed_at timestamp, quarantined boolean"
        )
        return f"{event_schema(raw_schema(self.source.contract))}, {extra_fields}"

    def _entries(self, log_df: DataFrame) -> DataFrame:
        return wal_entries(log_df, self.source)

    def _numbered(self, entries: DataFrame, first_offset: int) -> DataFrame | None:
        return (
            None
            if entries.isEmpty()
            else deduplicate_entries(entries).selectExpr("*", "log_offset AS offset")
        )

    def _changes(self, entries: DataFrame) -> DataFrame:
        return entries.selectExpr(
            "operation",
            "offset",
            "before",
            "after",
            "log_offset AS log_position",
            "txn_id",
            "table_name",
            "record_id",
            "changed_at AS committed_at",
            "quarantined",
        )
