"""Skew-resistant row numbers and running aggregates that need no single task to hold a whole table or key.

A standard window shuffles all rows of a key to one task. Here, rows are range-partitioned by key and sort
order into blocks of similar size, so a hot key spans many blocks. Each block is processed independently
and then combined with the other blocks' partial aggregates (at most two rows per block).

Blocks are first materialized to a scratch table because their boundaries are sampled and must not change between
the two passes or after executor loss. Sampling scans the input an extra time, so cache expensive inputs.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Literal, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardgate.execution import materialize
from wardgate.functions.sql import alias_columns, literals, quoted
from wardgate.operators.rows import aggregate

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33

_COMBINE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


def _partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition with the input partition id as a tiebreaker, so even heavily duplicated rows are split."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, start: int = 0
) -> DataFrame:
    """Add `output_column` with consecutive row numbers in the given order, beginning at `start`."""
    sorted_df = _partition_by_range(df, order_by).sortWithinPartitions(*order_by)
    with_ids = materialize(
        sorted_df.withColumn(output_column, F.monotonically_increasing_id()),
        "numbering",
        dense=True,
    )
    block_expr = f"int(shiftright({quoted(output_column)}, {_ROW_BITS}))"
    block_sizes = (
        dict(aggregate(with_ids, [block_expr], size="count(*)").collect())
        if _has_multiple_blocks(with_ids)
        else {}
    )
    block_offsets = accumulate(
        (
            block_sizes.get(block_id, 0)
            for block_id in range(max(block_sizes, default=0))
        ),
        initial=start,
    )
    offset_expr = (
        f"array({literals(block_offsets)})[{block_expr}]" if block_sizes else start
    )
    return with_ids.withColumn(
        output_column,
        F.expr(f"{offset_expr} + ({quoted(output_column)} & {2**_ROW_BITS - 1})"),
    )


def _has_multiple_blocks(materialized_df: DataFrame) -> bool:
    """Return whether there may be multiple blocks to combine. Each block is written to its own files."""
    return len(materialized_df.inputFiles()) > 1


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows with the same key, excluding the current row.

    For an empty frame, the sum is 0 and the minimum and maximum are null.
    """

    function: Literal["sum", "min", "max"]
    value: str
    over: Literal["preceding", "following"] = "preceding"

    def window(
        self, value_expr: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> str:
        direction = "ASC" if self.over == "preceding" else "DESC"
        return (
            f"{self.function}({value_expr}) OVER (PARTITION BY {', '.join(partition_by)} "
            f"ORDER BY {', '.join(f'{column} {direction}' for column in order_by)} "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )


@dataclass(frozen=True)
class OrderedRows:
    """Rows range-partitioned into blocks for per-key running aggregates. Ties in `order` are broken arbitrarily."""

    blocks: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        partitioned = _partition_by_range(df, [*keys, *order_by]).withColumn(
            "_block", F.spark_partition_id()
        )
        blocks = materialize(partitioned, "ordering")
        return cls(_mark_boundary_keys(blocks, keys), tuple(keys), tuple(order_by))

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop("_block", "_on_edge")

    def where(self, condition: str) -> Self:
        return replace(self, blocks=self.blocks.where(condition))

    def with_running(self, **aggregates: RunningAggregate) -> Self:
        """Add one column for each running aggregate."""
        partition_by = ["_block", "_on_edge", *self.keys]
        local_exprs = {
            name: agg.window(agg.value, partition_by, self.order)
            for name, agg in aggregates.items()
        }
        cross_block_totals = self._other_blocks(aggregates)
        join_condition = F.expr(
            f"_block = _edge_block AND {_key_struct(self.keys)} = _edge_key"
        )
        joined = self.blocks.selectExpr("*", *alias_columns(local_exprs)).join(
            F.broadcast(cross_block_totals), join_condition, "left"
        )
        total_exprs = {
            name: _COMBINE_TEMPLATES[agg.function].format(name, f"_{name}")
            for name, agg in aggregates.items()
        }
        return replace(
            self,
            blocks=joined.selectExpr(
                *map(quoted, self.blocks.columns), *alias_columns(total_exprs)
            ),
        )

    def _other_blocks(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute other blocks' contributions to each block's first and last key (at most two rows per block)."""
        block_totals = aggregate(
            self.blocks.where("_on_edge"),
            [f"{_key_struct(self.keys)} AS _edge_key", "_block AS _edge_block"],
            **{
                name: f"{agg.function}({agg.value})" for name, agg in aggregates.items()
            },
        )
        cross_block_exprs = {
            f"_{name}": agg.window(name, ["_edge_key"], ["_edge_block"])
            for name, agg in aggregates.items()
        }
        return block_totals.selectExpr(
            "_edge_key", "_edge_block", *alias_columns(cross_block_exprs)
        )


def _key_struct(keys: Sequence[str]) -> str:
    return f"struct({', '.join(keys or ['TRUE'])})"


def _mark_boundary_keys(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag each block's first and last key, the only keys that can span multiple blocks."""
    is_multi_block = _has_multiple_blocks(blocks)
    if not keys or not is_multi_block:
        return blocks.withColumn("_on_edge", F.lit(is_multi_block))
    key_expr = _key_struct(keys)
    boundaries = aggregate(
        blocks, ["_block"], _first=f"min({key_expr})", _last=f"max({key_expr})"
    )
    joined = blocks.join(F.broadcast(boundaries), "_block")
    return joined.selectExpr(
        *map(quoted, blocks.columns),
        f"{key_expr} = _first OR {key_expr} = _last AS _on_edge",
    )
