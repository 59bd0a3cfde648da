"""General-purpose DataFrame helpers for filters, unions, aggregations and joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardgate.execution import materialize
from wardgate.functions.parsing import as_read
from wardgate.functions.sql import alias_columns, flatten_struct, quoted


def filter_without_pushdown(rows: DataFrame, condition: str) -> DataFrame:
    """Filter without predicate pushdown, for conditions on columns that are expensive to compute.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, so each value
    would be parsed once per reference and again for the output. A generator that emits zero or one rows
    is not pushed down, runs in the same codegen stage, and still allows column pruning.
    """
    return rows.selectExpr(
        "*", f"explode(IF({condition}, array(TRUE), NULL)) AS _kept"
    ).drop("_kept")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def aggregate(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by SQL expressions, optionally aliased, and compute named SQL aggregates."""
    return rows.groupBy(*map(F.expr, keys)).agg(*map(F.expr, alias_columns(aggregates)))


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], rank: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest `rank` per key, breaking ties on the other columns. Nulls rank lowest.

    Using an aggregate lets Spark reduce hot keys map-side, before the shuffle.
    """
    columns = rows.columns
    sort_fields = ", ".join(
        quoted(name) for name in dict.fromkeys([*rank, *columns]) if name not in keys
    )
    max_rows = aggregate(
        rows, [quoted(key) for key in keys], _winner=f"max(struct({sort_fields}))"
    )
    value_exprs = flatten_struct(
        "_winner", [name for name in columns if name not in keys]
    )
    return max_rows.selectExpr(*map(quoted, keys), *value_exprs).selectExpr(
        *map(quoted, columns)
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one row per join key.

    The lookup is materialized first. Spark then broadcasts it if its measured size allows, and otherwise splits
    skewed partitions, which it cannot do when one side comes directly from an aggregate on the join key.
    """
    return rows.join(materialize(lookup, "lookup"), list(keys), how)


def with_missing_as_null(raw: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null, leaving all other raw strings unchanged."""
    return raw.selectExpr(
        *alias_columns({name: as_read(quoted(name)) for name in raw.columns})
    )
