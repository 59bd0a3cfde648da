"""Sessionization: group each key's events into sessions separated by more than a given inactivity gap.

A span has a key, a `session_start`, a `session_end` and counts. Events are pre-aggregated to one span per
key and gap-sized time bucket, so the number of rows in the window that merges spans is bounded by the
time range, not by a key's event volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from wardgate.functions.sql import quoted
from wardgate.operators.rows import aggregate

_MICROSECOND = timedelta(microseconds=1)


def compute_activity_spans(
    df: DataFrame, key: str, time_col: str, gap: timedelta, **agg_exprs: str
) -> DataFrame:
    """Pre-aggregate events into one span per key and gap-sized time bucket. `agg_exprs` must be additive."""
    key, time_col = quoted(key), quoted(time_col)
    bucket_expr = f"unix_micros({time_col}) - pmod(unix_micros({time_col}), {gap // _MICROSECOND}) AS _slot"
    spans = aggregate(
        df,
        [key, bucket_expr],
        session_start=f"min({time_col})",
        session_end=f"max({time_col})",
        **agg_exprs,
    )
    return spans.drop("_slot")


def join_spans(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap` apart, and sum their counts."""
    count_columns = [
        name
        for name in spans.columns
        if name not in (key, "session_start", "session_end")
    ]
    window_spec = f"PARTITION BY {quoted(key)} ORDER BY session_start"
    prev_max_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_new_session = f"unix_micros(session_start) - unix_micros({prev_max_end}) > {gap // _MICROSECOND}"
    numbered_df = spans.selectExpr("*", f"{is_new_session} AS _opens").selectExpr(
        "*", f"count_if(_opens) OVER ({window_spec}) AS _session"
    )
    sessions_df = aggregate(
        numbered_df,
        [quoted(key), "_session"],
        session_start="min(session_start)",
        session_end="max(session_end)",
        **{name: f"sum({quoted(name)})" for name in count_columns},
    )
    return sessions_df.drop("_session")
