"""As-of (point-in-time) join."""

from pyspark.sql import DataFrame

from wardgate.execution import cached
from wardgate.functions.sql import flatten_struct, quoted
from wardgate.operators.ordering import OrderedRows, RunningAggregate
from wardgate.operators.rows import union_all


def join_as_of(
    df: DataFrame, history: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Join each row to the latest `history` entry with the same key at or before the row's timestamp.

    Both DataFrames must contain `key` and `time_column`. Timestamp ties are broken by the remaining
    `history` columns. Unmatched rows get nulls; null keys and timestamps never match.

    The inputs are unioned and sorted, and the latest entry is forward-filled. This avoids a per-key
    Cartesian product of rows and entries, however skewed the keys are.
    """
    key, time_column = quoted(key), quoted(time_column)
    value_columns = [
        name for name in history.columns if quoted(name) not in (key, time_column)
    ]
    entries = history.where(
        f"{key} IS NOT NULL AND {time_column} IS NOT NULL"
    ).selectExpr(
        key,
        time_column,
        f"struct({time_column}, {', '.join(map(quoted, value_columns))}) AS _entry",
        "FALSE AS _asks",
    )
    with cached(entries):
        merged = OrderedRows.of(
            union_all([df.selectExpr("*", "TRUE AS _asks"), entries]),
            [key],
            [time_column, "_asks"],
        )
    filled_df = merged.with_running(
        _match=RunningAggregate("max", "_entry")
    ).rows.where("_asks")
    return filled_df.selectExpr(
        *map(quoted, df.columns), *flatten_struct("_match", value_columns)
    )
