"""Split a DataFrame into batches for delivery or replay."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardgate.errors import ConfigurationError, WardgateError
from wardgate.execution import materialize, summarize
from wardgate.functions.draws import random_below, random_uniform
from wardgate.functions.sql import literal, literals, quoted
from wardgate.operators.ordering import number_rows
from wardgate.operators.rows import aggregate


def assign_batches(
    df: DataFrame, order_by: Sequence[Column], batch_size: int
) -> DataFrame:
    """Add a zero-based `row_no` in the given order and a `batch_no` for consecutive fixed-size batches."""
    if batch_size < 1:
        raise ConfigurationError("A batch must hold at least one row")
    return number_rows(df, order_by, "row_no").selectExpr(
        "*", f"row_no DIV {batch_size} AS batch_no"
    )


def first_rows(
    df: DataFrame, sort_key: str, tiebreakers: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows by the bigint expression `sort_key` (nulls last), then by `tiebreakers`.

    Adds a zero-based `row_no`. To avoid a full sort, only rows up to a cutoff are sorted. Sort keys are hashed
    into a fixed number of buckets, and the cutoff is the `limit`-th smallest bucket minimum, which guarantees
    at least `limit` rows at or below it.
    """
    keys_df = df.selectExpr(f"{sort_key} AS lead")
    bucket_minima = aggregate(
        keys_df, [f"pmod(xxhash64(lead), {4 * limit + 1})"], lowest="min(lead)"
    )
    cutoff = summarize(
        bucket_minima, bound=f"get(sort_array(collect_list(lowest)), {limit - 1})"
    )["bound"]
    candidates = materialize(
        df.where(f"{literal(cutoff)} IS NULL OR {sort_key} <= {literal(cutoff)}"),
        "first-rows",
    )
    return number_rows(
        candidates, [F.expr(sort_key).asc_nulls_last(), *tiebreakers], "row_no"
    ).where(f"row_no < {limit}")


def resample(
    df: DataFrame, size: int, seed: int, identity: str = "monotonically_increasing_id()"
) -> DataFrame:
    """Sample exactly `size` rows uniformly with replacement, numbered by `draw_no`. Empty input yields no rows.

    `identity` must uniquely identify each row. If it is independent of partitioning, so is the sample.

    The full input is not shuffled. Only a prefix of a random permutation is computed, since `size` draws
    select at most that many distinct rows. Draws with the same index map to the same row.
    """
    row_count = df.count()
    # Oversample by ten standard deviations: the probability of getting fewer than `size` rows is below 1e-20.
    fraction = (size + 10 * math.sqrt(size) + 100) / max(row_count, 1)
    keyed_df = df.selectExpr("*", f"{random_uniform(seed, 'order', identity)} AS _lot")
    candidates = number_rows(
        materialize(keyed_df.where(f"_lot < {literal(fraction)}"), "lots"),
        ["_lot"],
        "_place",
    )
    if candidates.count() < min(size, row_count):
        raise WardgateError(
            f"Seed {seed} drew too few rows; `identity` may not tell the rows apart"
        )
    index_expr = random_below(max(row_count, 1), seed, "index", "id")
    draws = df.sparkSession.range(size).selectExpr(
        "id AS draw_no", f"{index_expr} AS _index"
    )
    positions = number_rows(draws.select("_index").distinct(), ["_index"], "_place")
    return (
        draws.join(positions, "_index")
        .join(candidates, "_place")
        .selectExpr("draw_no", *map(quoted, df.columns))
    )


def split_by_range(df: DataFrame, range_key: str, num_splits: int) -> list[DataFrame]:
    """Split a DataFrame into up to `num_splits` similarly sized, ascending ranges of a bigint expression.

    Each row belongs to exactly one split. Equal values stay together, and nulls go in the first split.
    """
    if num_splits < 2:
        return [df]
    quantiles = literals(i / num_splits for i in range(1, num_splits))
    bounds = sorted(
        set(
            summarize(
                df, bounds=f"percentile_approx({range_key}, array({quantiles}), 100)"
            )["bounds"]
            or []
        )
    )
    if not bounds:
        return [df]
    conditions = [
        f"{range_key} <= {literal(bounds[0])} OR {range_key} IS NULL",
        *(
            f"{range_key} > {literal(low)} AND {range_key} <= {literal(high)}"
            for low, high in pairwise(bounds)
        ),
        f"{range_key} > {literal(bounds[-1])}",
    ]
    return [df.where(condition) for condition in conditions]
