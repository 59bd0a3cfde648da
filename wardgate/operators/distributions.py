"""Histograms and divergence between distributions.

Numeric inputs have key columns, a `number` and a `weight` (its frequency). The keys identify columns or
months, so the size of the broadcast range tables is bounded by the number of columns and months.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardgate.execution import materialize
from wardgate.functions.parsing import as_number
from wardgate.functions.sql import literal, quoted
from wardgate.functions.times import month_start
from wardgate.operators.profiling import COLUMN_KEYS, NULL_LABEL, value_counts
from wardgate.operators.rows import aggregate, union_all, filter_without_pushdown

BINS = 20

# Smoothing term added to every density to keep the divergence finite when a bin is empty in one sample.
DENSITY_FLOOR = 1e-9

# No divergence is reported if either sample has fewer values than this.
MIN_SAMPLE = 10

_BIN_NO = (
    f"int(least({BINS - 1}, floor(try_divide(number - low, high - low) * {BINS})))"
)
_WIDTH = f"((high - low) / {BINS})"


def get_numeric_value_counts(counts: DataFrame) -> DataFrame:
    """Return the counts of values that parse as numbers, by `source_id` and `column_name`."""
    parsed_df = counts.selectExpr(
        *COLUMN_KEYS, f"{as_number('value_text')} AS number", "value_count AS weight"
    )
    return filter_without_pushdown(parsed_df, "number IS NOT NULL")


def compute_histograms(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute equal-width density histograms, including empty bins. Constant data gets a range of width one."""
    keys = list(keys)
    df = materialize(df, "numbers")
    margin = "IF(min(number) = max(number), 0.5D, 0D)"
    ranges = aggregate(
        df,
        keys,
        low=f"min(number) - {margin}",
        high=f"max(number) + {margin}",
        total="sum(weight)",
    )
    binned_df = (
        df.join(F.broadcast(ranges), keys)
        .selectExpr("*", f"{_BIN_NO} AS bin_no")
        .drop("number")
    )
    empty_bins = ranges.selectExpr(
        "*", f"explode(sequence(0, {BINS - 1})) AS bin_no", "0L AS weight"
    )
    bins = aggregate(
        union_all([binned_df, empty_bins]),
        [*keys, "low", "high", "total", "bin_no"],
        value_count="sum(weight)",
    )
    return bins.selectExpr(
        *keys,
        "bin_no",
        f"low + bin_no * {_WIDTH} AS bin_low",
        f"low + (bin_no + 1) * {_WIDTH} AS bin_high",
        "value_count",
        f"try_divide(value_count, {_WIDTH}) / total AS density",
    )


def compute_kl_divergences(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the Kullback-Leibler divergence, in nats, of the `is_base` sample from the other sample.

    Both samples are binned over their combined range. `df` is read twice, so it should be materialized.
    """
    keys = list(keys)
    ranges = aggregate(
        df,
        keys,
        low="min(number)",
        high="max(number)",
        base_numbers="sum(weight) FILTER (WHERE is_base)",
        other_numbers="sum(weight) FILTER (WHERE NOT is_base)",
        base_sum="sum(number * weight) FILTER (WHERE is_base)",
        other_sum="sum(number * weight) FILTER (WHERE NOT is_base)",
    ).where(f"base_numbers >= {MIN_SAMPLE} AND other_numbers >= {MIN_SAMPLE}")
    bins = aggregate(
        df.join(F.broadcast(ranges), keys),
        [*ranges.columns, _BIN_NO],
        base="sum(IF(is_base, weight, 0))",
        other="sum(IF(is_base, 0, weight))",
    )
    # Multiply the density floor by the bin width to get a probability mass. Both samples have the same
    # normalizing constant, so bins that are empty in both contribute nothing and can be omitted.
    epsilon = f"{literal(DENSITY_FLOOR)} * {_WIDTH}"
    p, q = (
        f"(({side} / {side}_numbers + {epsilon}) / (1 + {BINS} * {epsilon}))"
        for side in ("base", "other")
    )
    return aggregate(
        bins,
        [*keys, "base_numbers", "other_numbers"],
        base_mean="max(base_sum) / base_numbers",
        other_mean="max(other_sum) / other_numbers",
        kl_divergence=f"greatest(sum({p} * ln(try_divide({p}, {q}))), 0D)",
    )


def compare_tables(base: DataFrame, other: DataFrame) -> DataFrame:
    """Compute the KL divergence of each shared column that has enough numeric values in both tables."""
    shared_columns = [quoted(name) for name in base.columns if name in other.columns]
    # Count strings that cannot be numeric as null to keep keys and timestamps out of the shuffle.
    exprs = [
        f"IF(string({name}) RLIKE '[a-df-zA-DF-Z:]', NULL, string({name})) AS {name}"
        for name in shared_columns
    ]
    counts = value_counts(
        {"base": base.selectExpr(*exprs), "other": other.selectExpr(*exprs)}
    )
    counts = materialize(counts, "value-counts")
    sizes = aggregate(
        counts,
        ["column_name"],
        base_rows="sum(value_count) FILTER (WHERE source_id = 'base')",
        other_rows="sum(value_count) FILTER (WHERE source_id = 'other')",
    )
    samples = get_numeric_value_counts(counts).selectExpr(
        "*", "source_id = 'base' AS is_base"
    )
    return sizes.join(
        compute_kl_divergences(samples, ["column_name"]), "column_name"
    ).drop("base_mean", "other_mean")


def compute_monthly_drift(
    df: DataFrame, columns: Sequence[str], time_column: str
) -> DataFrame:
    """For each numeric column, compute each month's KL divergence from the previous calendar month."""
    monthly_df = df.selectExpr(
        f"{month_start(quoted(time_column))} AS month", *map(quoted, columns)
    )
    unpivoted_df = monthly_df.unpivot(
        "month", list(map(quoted, columns)), "column_name", "number"
    )
    counts = materialize(
        aggregate(unpivoted_df, ["column_name", "month", "number"], weight="count(*)"),
        "numbers",
    )
    samples = counts.where("number IS NOT NULL").selectExpr(
        "*",
        "stack(2, month, TRUE, add_months(month, 1), FALSE) AS (month_start, is_base)",
    )
    return compute_kl_divergences(samples, ["column_name", "month_start"]).toDF(
        "column_name",
        "month_start",
        "value_count",
        "previous_count",
        "mean_value",
        "previous_mean",
        "kl_divergence",
    )


def compare_category_shares(base: DataFrame, other: DataFrame) -> DataFrame:
    """Compare each value's relative frequency per column in two tables, marking it 'new', 'gone' or 'both'."""
    counts = aggregate(
        value_counts({"base": base, "other": other}),
        ["column_name", f"coalesce(value_text, {literal(NULL_LABEL)}) AS value_text"],
        base_count="sum(IF(source_id = 'base', value_count, 0))",
        other_count="sum(IF(source_id = 'other', value_count, 0))",
    )
    return counts.selectExpr(
        "*",
        f"base_count / {max(base.count(), 1)} AS base_share",
        f"other_count / {max(other.count(), 1)} AS other_share",
        "CASE WHEN base_count = 0 THEN 'new' WHEN other_count = 0 THEN 'gone' ELSE 'both' END AS presence",
    )
