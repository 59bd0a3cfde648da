"""Reloading a CDC consumer from full extracts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from wardgate.catalog import Source
from wardgate.functions.sql import quoted
from wardgate.operators.change_events import (
    change_events,
    event_schema,
    rows_to_changes,
)
from wardgate.operators.ordering import number_rows
from wardgate.operators.rows import union_all
from wardgate.operators.versions import get_current_rows
from wardgate.sources.folders import JobFolders
from wardgate.sources.formats import PARQUET
from wardgate.sources.schemas import cleaned_schema


def republish_extract(
    old_raw: DataFrame,
    new_raw: DataFrame,
    source: Source,
    output_root: str,
    start_offset: int = 0,
) -> DataFrame:
    """Write a DELETE event for each current row of the old extract, then a SNAPSHOT event for each of the new one.

    Offsets are contiguous and ordered by key within each operation. Returns the written events.
    """
    key_exprs = ", ".join(
        f"coalesce(before.{name}, after.{name})"
        for name in map(quoted, source.key_columns)
    )
    changes_df = union_all(
        rows_to_changes(get_current_rows(raw, source), operation).selectExpr(
            "*", f"{operation_order} AS part", f"struct({key_exprs}) AS record_id"
        )
        for operation_order, (raw, operation) in enumerate(
            [(old_raw, "DELETE"), (new_raw, "SNAPSHOT")]
        )
    )
    numbered_df = number_rows(
        changes_df, ["part", "record_id"], "offset", start_offset
    ).drop("part", "record_id")
    path = JobFolders(output_root, f"republish_{source.source_id}").events
    PARQUET.write(
        change_events(numbered_df, source, datetime.now(UTC)), path, "overwrite"
    )
    return PARQUET.read(
        old_raw.sparkSession, path, event_schema(cleaned_schema(source.contract))
    )
