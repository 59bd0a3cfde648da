"""Normalize trigger logs and write-ahead logs (WAL) to a common schema.

Each entry has a `log_offset` that defines the log order, the `stored_operation` and its uppercase form
`operation`, the changed row's `record_id`, a `changed_at` timestamp, and the `before` and `after` row images,
which are nullable structs of raw strings. Rows with the same offset are duplicates of one entry.
"""

from pyspark.sql import DataFrame

from wardgate.catalog import Source
from wardgate.functions.json_text import parse_json_object
from wardgate.functions.sql import literal, is_in
from wardgate.sources.schemas import raw_schema

OPERATIONS = ("INSERT", "UPDATE", "DELETE", "SNAPSHOT")
IS_VALID_OPERATION = f"coalesce({is_in('operation', OPERATIONS)}, FALSE)"

# Initial offset of a consumer that has not processed any entries.
NO_OFFSET = -1

# Columns retained when an entry is dead-lettered.
ENTRY_COLUMNS = (
    "log_offset",
    "stored_operation",
    "record_id",
    "changed_at",
    "before",
    "after",
)


def entry_schema(source: Source) -> str:
    image_type = f"struct<{raw_schema(source.contract)}>"
    return (
        "log_offset bigint, stored_operation string, record_id string, changed_at timestamp, "
        f"before {image_type}, after {image_type}"
    )


def parse_trigger_log(trigger_log: DataFrame) -> DataFrame:
    """Map a trigger log to the common entry schema. Its row images are already structs."""
    return trigger_log.selectExpr(
        "trigger_offset AS log_offset",
        "operation AS stored_operation",
        "upper(operation) AS operation",
        "record_id",
        "trigger_timestamp AS changed_at",
        "before_row AS before",
        "after_row AS after",
    )


def wal_entries(wal: DataFrame, source: Source) -> DataFrame:
    """Parse the WAL entries for one source table, including `txn_id` and `table_name`."""
    return _parse_wal(
        wal.where(f"table_name = {literal(source.source_id)}"),
        raw_schema(source.contract),
    )


def parse_wal_all_tables(wal: DataFrame) -> DataFrame:
    """Parse the WAL entries for all tables. Schemas differ by table, so row images only indicate presence."""
    return _parse_wal(wal, "_ string")


def _parse_wal(wal: DataFrame, image_schema: str) -> DataFrame:
    return wal.selectExpr(
        "log_position AS log_offset",
        "operation AS stored_operation",
        "upper(operation) AS operation",
        "record_id",
        "committed_at AS changed_at",
        f"{parse_json_object('old_row', image_schema)} AS before",
        f"{parse_json_object('new_row', image_schema)} AS after",
        "txn_id",
        "table_name",
    )


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by log offset. Duplicates are dropped map-side first, which keeps the shuffle small."""
    return entries.dropDuplicates(["log_offset"])
