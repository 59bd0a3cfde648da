"""Frequency-weighted sampling of values from columns of any cardinality.

Each distinct value of a column is assigned a contiguous range of slots, one per occurrence, and sampling
picks a random slot. To resolve a slot to its value with an equi-join, the slots are split into as many
equal-width bins as there are values, and each value is listed under every bin it overlaps (the guide table
of Chen and Asau). A sample then matches two candidate values on average, and since all bins are equally
likely, a dominant value does not create a hot join key.

Slots are assigned by hash bucket and then by value. That order depends only on the values, and because
they are distinct, the buckets are roughly equal in size.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardgate.catalog import LogicalType
from wardgate.execution import materialize, summary_table
from wardgate.functions.draws import random_below
from wardgate.functions.parsing import as_number, as_time
from wardgate.functions.sql import literal, literals, quoted
from wardgate.operators.profiling import COLUMN_KEYS
from wardgate.operators.rows import aggregate, filter_without_pushdown
from wardgate.operators.slot_lookup import Lookup, SlotLookup

ColumnId = tuple[str, str]

# A column's guide table is broadcast up to this size and shuffled beyond it.
MAX_BROADCAST_BYTES = 16 * 2**20
_ENTRY_BYTES = 48

# A value that overlaps more bins than this is exploded across multiple tasks.
MAX_STRETCHES_PER_ROW = 100_000

ROWS_PER_BUCKET = 50_000
_MAX_BUCKETS = 2**14

_ROWS_PER_TASK = 2_000_000

_STORAGE_COLUMNS = {
    LogicalType.DATETIME: "time",
    LogicalType.INT: "number",
    LogicalType.FLOAT: "number",
}


@dataclass(frozen=True)
class ValuePool:
    """The values to sample for one column. `holder` names their column in `laid_out`; `size` has the pool's stats.

    Timestamps are stored as epoch microseconds, which is more compact.
    """

    laid_out: DataFrame
    holder: str
    size: Row | None

    @property
    def longest_text(self) -> int:
        """Maximum string length in bytes, or 0 for a timestamp or numeric pool."""
        return 0 if self.size is None else self.size.longest

    @property
    def is_small(self) -> bool:
        """Whether the guide table, which has at most twice as many rows as there are values, can be broadcast."""
        return (
            self.size is None
            or 2 * self.size.entries * (_ENTRY_BYTES + self.size.longest)
            <= MAX_BROADCAST_BYTES
        )

    def draw(self, rows: DataFrame, name: str, seed: int, identity: str) -> DataFrame:
        """Add a column with an independently sampled value for each row, or null if the pool is empty."""
        return self.typed(self._with_held_value(rows, name, seed, identity), name)

    def lookup(self, name: str, seed: int) -> Lookup:
        """Build a `Lookup` that yields the same samples as `draw` for rows numbered by `_row`, in the storage type."""
        slot_count = self.size.slots
        entry_bytes = 16 + self.size.text_bytes // slot_count
        return Lookup(
            self._spans("value"),
            slot_count,
            entry_bytes,
            random_below(slot_count, seed, name, "_row"),
        )

    def typed(self, df: DataFrame, name: str) -> DataFrame:
        """Convert a sampled column from its storage type: epoch microseconds become timestamps."""
        return (
            df.withColumn(name, F.expr(f"timestamp_micros({quoted(name)})"))
            if self.holder == "time"
            else df
        )

    def _with_held_value(
        self, rows: DataFrame, name: str, seed: int, identity: str
    ) -> DataFrame:
        """Add samples in the storage type. Slots and bins are computed in the join condition to avoid shuffling them."""
        if self.size is None:
            return rows.withColumn(
                name, F.lit(None).cast(self.laid_out.schema[self.holder].dataType)
            )
        bin_width = -(-self.size.slots // self.size.entries)
        guide_df = self._guide(quoted(name), bin_width).hint(
            "broadcast" if self.is_small else "merge"
        )
        slot = random_below(self.size.slots, seed, name, identity)
        join_condition = f"{slot} DIV {bin_width} = _first DIV {bin_width} + _step AND {slot} >= _first AND {slot} < _first + _weight"
        return rows.join(guide_df, F.expr(join_condition)).drop(
            "_first", "_weight", "_part", "_step"
        )

    def _spans(self, name: str) -> DataFrame:
        slot_counts = self.size.slots_by_bucket
        bucket_offsets = accumulate(
            (slot_counts.get(bucket, 0) for bucket in range(max(slot_counts))),
            initial=0,
        )
        first_slot_expr = f"array({literals(bucket_offsets)})[bucket] + place"
        return self.laid_out.where(f"pool_no = {self.size.pool_no}").selectExpr(
            f"{self.holder} AS {name}",
            f"{first_slot_expr} AS _first",
            "weight AS _weight",
        )

    def _guide(self, name: str, bin_width: int) -> DataFrame:
        """Build the guide table with one row per value and overlapping bin. `_step` indexes a value's bins from 0."""
        spans_df = self._spans(name)
        first_step = "0L"
        last_step = f"(_first + _weight - 1) DIV {bin_width} - _first DIV {bin_width}"
        if self.size.heaviest // bin_width > MAX_STRETCHES_PER_ROW:
            splits_df = spans_df.selectExpr(
                "*",
                f"explode(sequence({first_step}, {last_step}, {MAX_STRETCHES_PER_ROW})) AS _part",
            )
            spans_df = splits_df.repartition(
                self.size.entries // MAX_STRETCHES_PER_ROW + 1, "_part"
            )
            first_step = "_part"
            last_step = f"least(_part + {MAX_STRETCHES_PER_ROW - 1}, {last_step})"
        return spans_df.selectExpr(
            "*", f"explode(sequence({first_step}, {last_step})) AS _step"
        )


def sample_from_pools(
    spark: SparkSession, pools: Mapping[str, ValuePool], row_count: int, seed: int
) -> DataFrame:
    """Generate rows numbered from 1 in `_row`, with one column of sampled values per named pool."""
    large_pools = {name: pool for name, pool in pools.items() if not pool.is_small}
    slot_lookup = SlotLookup(
        spark,
        row_count,
        {name: pool.lookup(name, seed) for name, pool in large_pools.items()},
    )
    if slot_lookup.beats_joins:
        df = slot_lookup.rows()
        columns_to_join = [name for name in pools if name not in large_pools]
        for name, pool in large_pools.items():
            df = pool.typed(df, name)
    else:
        num_partitions = max(
            spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_TASK
        )
        df = spark.range(1, row_count + 1, numPartitions=num_partitions).toDF("_row")
        columns_to_join = list(pools)
    # Run the shuffle joins first, while the rows are still narrow, in ascending order of maximum value length.
    for name in sorted(
        columns_to_join,
        key=lambda name: (pools[name].is_small, pools[name].longest_text),
    ):
        df = pools[name].draw(df, name, seed, "_row")
    return df


def value_pools(
    counts_df: DataFrame, types: Mapping[ColumnId, LogicalType], row_count: int
) -> dict[ColumnId, ValuePool]:
    """Build a pool for each column in `types`. Timestamp and numeric pools exclude values that fail to parse.

    `row_count` is the row count of the largest table and determines the number of hash buckets.
    """
    storage_columns = {
        column: _STORAGE_COLUMNS.get(logical_type, "text")
        for column, logical_type in types.items()
    }
    num_buckets = min(row_count // ROWS_PER_BUCKET + 1, _MAX_BUCKETS)
    bucket = F.expr(f"pmod(hash(time, number, text), {num_buckets})")
    # The window reuses this partitioning, and adding the bucket column afterwards keeps it out of the shuffle.
    values_df = (
        _parse_pool_values(counts_df, storage_columns)
        .repartition("pool_no", bucket)
        .withColumn("bucket", bucket)
    )
    cumulative_window = "PARTITION BY pool_no, bucket ORDER BY time, number, text ROWS UNBOUNDED PRECEDING"
    offsets_df = values_df.selectExpr(
        "*", f"sum(weight) OVER ({cumulative_window}) - weight AS place"
    )
    layout_df = materialize(offsets_df, "value-pools", dense=True)
    sizes = {size.pool_no: size for size in _compute_pool_sizes(layout_df).collect()}
    return {
        column: ValuePool(layout_df, storage_column, sizes.get(pool_no))
        for pool_no, (column, storage_column) in enumerate(storage_columns.items())
    }


def _parse_pool_values(
    counts_df: DataFrame, storage_columns: Mapping[ColumnId, str]
) -> DataFrame:
    pool_records = [
        {
            "source_id": source_id,
            "column_name": name,
            "pool_no": pool_no,
            "holder": storage_column,
        }
        for pool_no, ((source_id, name), storage_column) in enumerate(
            storage_columns.items()
        )
    ]
    schema = "source_id string, column_name string, pool_no int, holder string"
    pools_df = summary_table(counts_df.sparkSession, pool_records, schema)
    parse_exprs = {
        "time": f"unix_micros({as_time('value_text')})",
        "number": as_number("value_text"),
        "text": "value_text",
    }
    values_df = counts_df.join(F.broadcast(pools_df), COLUMN_KEYS).selectExpr(
        "pool_no",
        *(
            f"IF(holder = {literal(column)}, {expr}, NULL) AS {column}"
            for column, expr in parse_exprs.items()
        ),
        "value_count AS weight",
    )
    return filter_without_pushdown(
        values_df, " OR ".join(f"{column} IS NOT NULL" for column in parse_exprs)
    )


def _compute_pool_sizes(layout_df: DataFrame) -> DataFrame:
    bucket_stats_df = aggregate(
        layout_df,
        ["pool_no", "bucket"],
        entries="count(*)",
        slots="sum(weight)",
        heaviest="max(weight)",
        longest="coalesce(max(octet_length(text)), 0)",
        text_bytes="coalesce(sum(weight * octet_length(text)), 0)",
    )
    return aggregate(
        bucket_stats_df,
        ["pool_no"],
        entries="sum(entries)",
        slots="sum(slots)",
        heaviest="max(heaviest)",
        longest="max(longest)",
        text_bytes="sum(text_bytes)",
        slots_by_bucket="map_from_entries(collect_list((bucket, slots)))",
    )
