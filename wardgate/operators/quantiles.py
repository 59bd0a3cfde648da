"""Exact (rank-based) and approximate (sketch-based) quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wardgate.execution import materialize
from wardgate.functions.sql import literals, quoted
from wardgate.operators.ordering import OrderedRows, RunningAggregate
from wardgate.operators.rows import aggregate, join_lookup

# Tukey's outer fences lie this many interquartile ranges beyond the quartiles.
FENCE_IQR_MULTIPLIER = 3
_FENCE_TOLERANCE = 1e-9


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's `size` n and, for each named probability q, the value at rank ceil(q * n).

    Spark's exact percentiles hold a group's values in one task's memory. Here the values are counted and
    ranked by a running sum, which distributes a large group across many tasks.
    """
    key_expr = f"struct({', '.join(map(quoted, keys))}) AS grouping_key"
    values = df.selectExpr(key_expr, f"{quoted(value_column)} AS value").where(
        "value IS NOT NULL"
    )
    counts = aggregate(values, values.columns, weight="count(*)")
    ranked = OrderedRows.of(counts, ["grouping_key"], ["value"]).with_running(
        below=RunningAggregate("sum", "weight"),
        above=RunningAggregate("sum", "weight", over="following"),
    )
    quantile_exprs = {
        name: f"min(value) FILTER (WHERE below + weight >= {probability} * (below + weight + above))"
        for name, probability in probabilities.items()
    }
    group_stats = aggregate(
        ranked.rows, ["grouping_key"], size="sum(weight)", **quantile_exprs
    )
    return group_stats.selectExpr("grouping_key.*", "size", *probabilities)


def find_extreme_outliers(
    df: DataFrame, keys: Sequence[str], value_column: str, min_group_size: int = 10
) -> DataFrame:
    """Return rows beyond their group's `low_fence` or `high_fence`, with `side` indicating which."""
    df = materialize(df, "fenced-rows")
    quartiles = compute_exact_quantiles(
        df, keys, value_column, {"q1": 0.25, "q3": 0.75}
    ).where(f"size >= {min_group_size}")
    fences = quartiles.selectExpr(
        *map(quoted, keys),
        f"q1 - {FENCE_IQR_MULTIPLIER} * (q3 - q1) AS low_fence",
        f"q3 + {FENCE_IQR_MULTIPLIER} * (q3 - q1) AS high_fence",
    )
    side_expr = f"""
        CASE WHEN {quoted(value_column)} < low_fence - {_FENCE_TOLERANCE} THEN 'low'
             WHEN {quoted(value_column)} > high_fence + {_FENCE_TOLERANCE} THEN 'high' END"""
    with_fences = join_lookup(df, fences, keys)
    return with_fences.selectExpr(
        *map(quoted, df.columns), "low_fence", "high_fence", f"{side_expr} AS side"
    ).where("side IS NOT NULL")


def estimate_delay_quantiles(
    df: DataFrame, keys: Sequence[str], delay_expr: str, rank_error: float = 0.001
) -> DataFrame:
    """Return each group's exact `row_count` and `max_seconds`, plus p50, p95 and p99 within `rank_error`."""
    probabilities = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    percentiles_expr = f"percentile_approx({delay_expr}, array({literals(probabilities.values())}), {int(1 / rank_error)})"
    quantile_exprs = {
        name: f"{percentiles_expr}[{index}]" for index, name in enumerate(probabilities)
    }
    return aggregate(
        df,
        keys,
        row_count="count(*)",
        **quantile_exprs,
        max_seconds=f"max({delay_expr})",
    )
