"""Build the change events published by change data capture (CDC) jobs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from wardgate.catalog import Source
from wardgate.errors import ConfigurationError
from wardgate.functions.sql import literal, quoted
from wardgate.sources.change_logs import OPERATIONS

_CHANGE_COLUMNS = ("operation", "offset", "before", "after")


def event_schema(image_schema: str) -> str:
    return (
        f"cdc_event_id string, operation string, offset bigint, before struct<{image_schema}>, "
        f"after struct<{image_schema}>, source_id string, dataset_id string, schema_version string, "
        "captured_at timestamp"
    )


def rows_to_changes(
    df: DataFrame, operation: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Convert each row to a change, using it as the before image for a DELETE and the after image otherwise."""
    if operation not in OPERATIONS:
        raise ConfigurationError(
            f"Unknown operation {operation!r}; choose one of {', '.join(OPERATIONS)}"
        )
    image = (
        f"struct({', '.join(quoted(name) for name in df.columns if name not in carry)})"
    )
    is_delete = literal(operation == "DELETE")
    return df.selectExpr(
        *carry,
        f"{literal(operation)} AS operation",
        f"IF({is_delete}, {image}, NULL) AS before",
        f"IF({is_delete}, NULL, {image}) AS after",
    )


def change_events(
    changes: DataFrame, source: Source, captured_at: datetime
) -> DataFrame:
    """Add a unique event id and source metadata to each change (operation, offset and before/after images).

    Extra columns, such as a transaction id, follow the standard ones.
    """
    return changes.selectExpr(
        "uuid() AS cdc_event_id",
        *_CHANGE_COLUMNS,
        f"{literal(source.source_id)} AS source_id",
        f"{literal(source.dataset.dataset_id)} AS dataset_id",
        f"{literal(source.dataset.schema_version)} AS schema_version",
        f"{literal(captured_at)} AS captured_at",
        *(quoted(name) for name in changes.columns if name not in _CHANGE_COLUMNS),
    )
