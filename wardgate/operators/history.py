"""Version history and point-in-time snapshots built from change log states."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from wardgate.execution import cached
from wardgate.functions.sql import flatten_struct, literals, named_struct, quoted
from wardgate.functions.times import first_cutoff_after
from wardgate.operators.ordering import OrderedRows, RunningAggregate
from wardgate.operators.rows import aggregate


def _project_state_expr(columns: Sequence[str]) -> str:
    return f"IF(state IS NULL, NULL, {named_struct({name: f'state.{quoted(name)}' for name in columns})})"


def build_version_history(
    states: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of each record's tracked columns.

    A version is closed by the entry that changes a tracked value or deletes the record. Duplicate
    entries do not change the state, so no deduplication is needed.
    """
    entries = states.selectExpr(
        "record_id",
        "log_offset",
        "changed_at",
        f"{_project_state_expr(tracked_columns)} AS state",
    )
    with cached(entries):
        ordered_entries = OrderedRows.of(entries, ["record_id"], ["log_offset"])
    state_changes = (
        ordered_entries.with_running(
            previous=RunningAggregate("max", "struct(log_offset, state)")
        )
        .where("NOT state <=> previous.state")
        .with_running(
            earlier_versions=RunningAggregate("sum", "int(state IS NOT NULL)"),
            closing=RunningAggregate(
                "min", "struct(log_offset, changed_at)", over="following"
            ),
        )
    )
    return state_changes.rows.where("state IS NOT NULL").selectExpr(
        "record_id",
        "earlier_versions + 1 AS version_no",
        *flatten_struct("state", tracked_columns),
        "log_offset AS from_position",
        "closing.log_offset AS to_position",
        "changed_at AS valid_from",
        "closing.changed_at AS valid_to",
        "closing IS NULL AS is_current",
    )


def get_states_as_of(
    states: DataFrame, cutoffs: Sequence[datetime], columns: Sequence[str]
) -> DataFrame:
    """Return `as_of`, `record_id` and `columns` for the records that exist at each of the ascending cutoffs.

    A record's state is its last entry in log order among those committed strictly before the cutoff.
    Entries are pre-aggregated to one per record and cutoff to bound the window partition size.
    """
    entries = states.selectExpr(
        "record_id",
        f"{first_cutoff_after('changed_at', cutoffs)} AS first_seen",
        f"struct(log_offset, {_project_state_expr(columns)} AS state) AS entry",
    )
    latest_entries = aggregate(
        entries.where("first_seen IS NOT NULL"),
        ["record_id", "first_seen"],
        entry="max(entry)",
    )
    cutoff_window = "OVER (PARTITION BY record_id ORDER BY first_seen)"
    intervals = latest_entries.selectExpr(
        "record_id",
        "first_seen",
        f"lead(first_seen, 1, {len(cutoffs)}) {cutoff_window} - 1 AS last_seen",
        f"max(entry) {cutoff_window} AS entry",
    )
    return intervals.where("entry.state IS NOT NULL").selectExpr(
        f"explode(slice(array({literals(cutoffs)}), first_seen + 1, last_seen - first_seen + 1)) AS as_of",
        "record_id",
        *flatten_struct("entry.state", columns),
    )
