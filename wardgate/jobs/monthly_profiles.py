"""Incremental monthly column profiles that can be merged without rescanning historical rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardgate.functions.sql import literal, named_struct, quoted
from wardgate.functions.times import month_start
from wardgate.operators.profiling import SKETCH_BITS
from wardgate.operators.rows import aggregate
from wardgate.sources.formats import PARQUET

_SCHEMA = """
    column_name string, size bigint, mean double, variance double, low double, high double,
    value_sketch binary, entity_sketch binary, month_start date"""


@dataclass(frozen=True)
class MonthlyProfiles:
    """Moments and distinct-count sketches of numeric columns, partitioned by month."""

    spark: SparkSession
    path: str

    def update(
        self,
        df: DataFrame,
        columns: Sequence[str],
        time_column: str,
        entity_column: str,
    ) -> None:
        """Overwrite the profiles for the months in `df`, including a distinct-count sketch of `entity_column`."""
        profile_exprs = ", ".join(map(_profile, columns))
        monthly_df = aggregate(
            df,
            [f"{month_start(quoted(time_column))} AS month_start"],
            profiles=f"array({profile_exprs})",
            entity_sketch=_distinct_count_sketch(quoted(entity_column)),
        )
        profiles_df = monthly_df.selectExpr(
            "inline(profiles)", "entity_sketch", "month_start"
        )
        PARQUET.write(
            profiles_df,
            self.path,
            "overwrite",
            ["month_start"],
            partitionOverwriteMode="dynamic",
        )

    def running(self) -> DataFrame:
        """Return each column's cumulative profile up to and including each month."""
        window = "OVER (PARTITION BY column_name ORDER BY month_start)"
        # Compute moments about the first month's mean to avoid catastrophic cancellation between large sums.
        monthly_df = PARQUET.read_if_present(self.spark, self.path, _SCHEMA).selectExpr(
            "*", f"first(mean, TRUE) {window} AS origin"
        )
        cumulative_df = monthly_df.selectExpr(
            "column_name",
            "month_start",
            "origin",
            f"sum(size) {window} AS value_count",
            f"try_divide(sum(size * (mean - origin)) {window}, sum(size) {window}) AS first_moment",
            f"try_divide(sum(size * (variance + pow(mean - origin, 2))) {window}, sum(size) {window}) AS second_moment",
            f"min(low) {window} AS min_value",
            f"max(high) {window} AS max_value",
            f"hll_sketch_estimate(hll_union_agg(value_sketch) {window}) AS distinct_estimate",
            f"hll_sketch_estimate(hll_union_agg(entity_sketch) {window}) AS entity_estimate",
        )
        return cumulative_df.selectExpr(
            "column_name",
            "month_start",
            "value_count",
            "origin + first_moment AS mean_value",
            "sqrt(abs(second_moment - pow(first_moment, 2))) AS std_value",
            "min_value",
            "max_value",
            "distinct_estimate",
            "entity_estimate",
        )


def _profile(name: str) -> str:
    value_expr = f"double({quoted(name)})"
    return named_struct(
        {
            "column_name": literal(name),
            "size": f"count({value_expr})",
            "mean": f"avg({value_expr})",
            "variance": f"var_pop({value_expr})",
            "low": f"min({value_expr})",
            "high": f"max({value_expr})",
            "value_sketch": _distinct_count_sketch(value_expr),
        }
    )


def _distinct_count_sketch(value_expr: str) -> str:
    """Build an HLL sketch aggregate. Values are hashed because sketches reject doubles and ignore empty strings."""
    return f"hll_sketch_agg(IF({value_expr} IS NULL, NULL, xxhash64({value_expr})), {SKETCH_BITS})"
