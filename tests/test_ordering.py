"""Test the skew-resistant operators against plain Python references on inputs that span many partitions."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.samples import utc_datetime, table
from tests.support import sort_rows, sorted_tuples
from wardgate.operators import components
from wardgate.operators.asof import join_as_of
from wardgate.operators.batching import split_by_range, assign_batches, first_rows
from wardgate.operators.components import find_connected_components
from wardgate.operators.ordering import OrderedRows, RunningAggregate, number_rows
from wardgate.operators.quantiles import compute_exact_quantiles
from wardgate.operators.sessions import compute_activity_spans, join_spans

pytestmark = pytest.mark.usefixtures("many_partitions")

KEYS = ["hot"] * 6 + ["a", "b", "z", None]


@pytest.fixture
def dice():
    return random.Random(7)


def test_row_numbers_are_consecutive_and_follow_sort_order(spark, dice):
    values = [dice.choice([None, 5, 5, dice.randrange(100)]) for _ in range(500)]
    numbered_df = number_rows(
        table(spark, zip(values), "value int"),
        [F.asc_nulls_last("value")],
        "place",
        start=10,
    )
    expected = sorted(values, key=lambda value: (value is None, value))
    assert sorted_tuples(numbered_df.select("place", "value")) == list(
        enumerate(expected, 10)
    )


def test_number_rows_handles_empty_input(spark):
    assert number_rows(spark.range(0), ["id"], "place").count() == 0


def test_identical_rows_are_distributed_across_blocks(spark):
    duplicates_df = spark.range(8000, numPartitions=8).selectExpr(
        "'same' AS key", "1 AS place"
    )
    sizes_df = (
        OrderedRows.of(duplicates_df, ["key"], ["place"])
        .blocks.groupBy("_block")
        .count()
    )
    assert max(size for _, size in sorted_tuples(sizes_df)) <= 2000


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "overall"])
def test_running_aggregates_cross_block_boundaries(spark, dice, keys):
    rows = [
        (dice.choice(KEYS), position, dice.choice([None, dice.randrange(1000)]))
        for position in range(400)
    ]
    ordered = OrderedRows.of(
        table(spark, rows, "key string, place int, value bigint"), keys, ["place"]
    )
    actual = ordered.with_running(
        total=RunningAggregate("sum", "value"),
        peak=RunningAggregate("max", "value"),
        low=RunningAggregate("min", "value", over="following"),
    )
    expected = []
    for key, position, value in rows:
        partition = [
            (pos, val)
            for row_key, pos, val in rows
            if val is not None and (row_key == key or not keys)
        ]
        preceding = [val for pos, val in partition if pos < position]
        following = [val for pos, val in partition if pos > position]
        expected.append(
            (
                key,
                position,
                value,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    assert ordered.blocks.select("_block").distinct().count() > 4
    assert sorted_tuples(actual.rows) == sort_rows(expected)


def test_as_of_join_matches_latest_entry_at_or_before_row_time(spark, dice):
    rows = [
        (dice.choice([*KEYS, "unknown"]), dice.choice([None, *range(60)]), i)
        for i in range(300)
    ]
    entries = [
        (dice.choice(KEYS), dice.randrange(10, 60), rank, dice.choice([None, "x"]))
        for rank in range(80)
    ] * 2
    joined_df = join_as_of(
        table(spark, rows, "key string, time int, number int"),
        table(spark, entries, "key string, time int, rank int, ward string"),
        "key",
        "time",
    )

    def find_latest_match(key, time):
        candidates = [
            entry
            for entry in entries
            if key and time is not None and entry[0] == key and entry[1] <= time
        ]
        return (
            max(candidates, key=lambda entry: entry[1:3])[2:]
            if candidates
            else (None, None)
        )

    assert sorted_tuples(joined_df) == sort_rows(
        (*row, *find_latest_match(*row[:2])) for row in rows
    )


def test_quantiles_are_exact_order_statistics(spark, dice):
    rows = [
        (dice.choice(KEYS), dice.choice([None, 1.0, dice.random()])) for _ in range(600)
    ]
    actual_df = compute_exact_quantiles(
        table(spark, rows, "key string, x double"),
        ["key"],
        "x",
        {"q1": 0.25, "q3": 0.75},
    )
    expected = []
    for key in set(KEYS):
        values = sorted(
            value for row_key, value in rows if row_key == key and value is not None
        )
        expected.append(
            (
                key,
                len(values),
                *(
                    values[math.ceil(quantile * len(values)) - 1]
                    for quantile in (0.25, 0.75)
                ),
            )
        )
    assert sorted_tuples(actual_df) == sort_rows(expected)


@pytest.mark.parametrize("edges_per_task", [30, components.EDGES_PER_TASK])
def test_connected_components_handle_long_chains_cycles_and_hubs(
    spark, dice, monkeypatch, setting, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    chain = [f"c{i:03}" for i in dice.sample(range(200), 200)]
    hub_edges = [("hub", f"s{i:02}") for i in range(50)]
    cycle_edges = [("x", "x\0"), ("x\0", "é"), ("é", "x")]
    ignored_edges = [("alone", "alone"), ("half", None)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *hub_edges,
        *hub_edges,
        *cycle_edges,
        *ignored_edges,
    ]
    expected = [
        (node, "c000", 200, 1 if node in (chain[0], chain[-1]) else 2) for node in chain
    ]
    expected += [
        ("hub", "hub", 51, 50),
        *((leaf, "hub", 51, 1) for _, leaf in hub_edges),
    ]
    expected += [(node, "x", 3, 2) for node, _ in cycle_edges]
    assert sorted_tuples(
        find_connected_components(table(spark, edges, "a string, b string"))
    ) == sort_rows(expected)


def test_late_row_merges_sessions_and_gap_threshold_is_inclusive(spark):
    gap = timedelta(minutes=30)
    start = utc_datetime("1969-12-31T23:10:00")

    def build_spans(*offsets):
        df = table(
            spark,
            [("k", start + offset) for offset in offsets],
            "key string, time timestamp",
        )
        return compute_activity_spans(df, "key", "time", gap, size="count(*)")

    beyond_gap = 3 * gap + timedelta(microseconds=1)
    initial_df = join_spans(
        build_spans(0 * gap, 0 * gap, 2 * gap, beyond_gap), "key", gap
    )
    assert initial_df.count() == 3
    merged_df = join_spans(initial_df.unionByName(build_spans(gap)), "key", gap)
    assert sorted_tuples(merged_df) == [
        ("k", start, start + 2 * gap, 4),
        ("k", start + beyond_gap, start + beyond_gap, 1),
    ]


def test_range_slices_are_ordered_and_contain_each_row_once(spark, dice):
    values = [dice.choice([None, 40, dice.randrange(100)]) for _ in range(200)]
    slices = [
        sorted_tuples(part)
        for part in split_by_range(
            table(spark, zip(values), "value bigint"), "value", 4
        )
    ]
    assert len(slices) > 1
    assert [row for part in slices for row in part] == sort_rows(zip(values))
    assert sum((40,) in part for part in slices) == 1


def test_only_last_batch_is_partial(spark):
    sizes_df = (
        assign_batches(spark.range(25), [F.col("id")], 10).groupBy("batch_no").count()
    )
    assert sorted_tuples(sizes_df) == [(0, 10), (1, 10), (2, 5)]


@pytest.mark.parametrize("count", [0, 2, 40, 950, 2000])
def test_first_rows_handles_ties_and_nulls_at_any_limit(spark, many_partitions, count):
    def get_leading_sort_key(row_id):
        return None if row_id % 10 == 0 else max(row_id // 3, 111)

    actual_df = first_rows(
        spark.range(1000),
        "IF(id % 10 = 0, NULL, greatest(id DIV 3, 111))",
        [F.desc("id")],
        count,
    )
    expected = sorted(
        range(1000),
        key=lambda i: (get_leading_sort_key(i) is None, get_leading_sort_key(i), -i),
    )[:count]
    assert sorted_tuples(actual_df.select("row_no", "id")) == list(enumerate(expected))
