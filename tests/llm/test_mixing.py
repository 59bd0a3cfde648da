from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    table,
    with_clashing_columns,
    split_words,
)
from tests.support import records, sorted_tuples
from wardgate.llm.mixing import cyclic_weights, mix_sources, plan_mix
from wardgate.llm.queries import source_mix

WEIGHTS_SCHEMA = "source string, weight double"


def water_filling_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_on_target(rows: list[dict]) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    sizes = {
        source: sum(row["size"] for row in rows_by_source[source])
        for source in sorted_sources
    }
    targets = water_filling_targets(
        sizes, {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    )
    for source, source_rows in rows_by_source.items():
        assert all(row["source_size"] == sizes[source] for row in source_rows)
        assert all(
            row["target"] == pytest.approx(targets[source]) for row in source_rows
        )
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )
        copy_counts = {row["copies"] for row in source_rows}
        assert max(copy_counts) <= min(3, min(copy_counts) + 1)


def skewed_corpus(spark):
    counts = {"a": 400, "b": 3, "Z": 40, "é": 25, "\U0001f600": 60, "～": 1, None: 12}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, generate_text(n, 5 + n % 30), source) for n, source in enumerate(sources)
    ]
    return table(
        spark,
        rows
        + [
            (-1, None, "empty"),
            *((-2 - n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)),
        ],
    )


def test_corpus_mix_meets_source_targets(spark, medium_data):
    docs_by_id = collect_by_id(spark.read.parquet(f"{medium_data}/documents.parquet"))
    mix = collect_by_id(source_mix(spark, medium_data))
    assert {n: row["size"] for n, row in mix.items()} == {
        n: len(split_words(row["text"])) for n, row in docs_by_id.items()
    }
    assert all(row["taken"] == row["size"] * row["copies"] for row in mix.values())
    assert_on_target(list(mix.values()))


def test_redistributes_capped_budget_and_samples_deterministically_per_seed(
    spark, many_partitions
):
    docs = skewed_corpus(spark)
    weights = cyclic_weights(docs, (1.0, 2.0, 3.0))
    plan = collect_by_id(plan_mix(docs, weights))
    assert_on_target(list(plan.values()))
    assert collect_by_id(plan_mix(docs.repartition(5), weights)) == plan
    assert collect_by_id(plan_mix(docs, weights, seed=1)) != plan


def test_fills_remaining_budget_with_short_documents_when_long_one_does_not_fit(
    spark, many_partitions
):
    sources = "abcdefgh"
    sizes = [5000] * 10 + [10] * 200
    rows = [
        (n, f"{source} " * size, source)
        for source in sources
        for n, size in enumerate(sizes)
    ]
    docs = with_clashing_columns(
        table(spark, rows + rows[::7]), "filler", "gap", "limit_draw"
    )
    plan_df = plan_mix(docs, cyclic_weights(docs, (1.0,)), budget=1500 * len(sources))
    sampled_sizes = Counter()
    for source, size, copies in sorted_tuples(
        plan_df.select("source", "size", "copies")
    ):
        sampled_sizes[source] += size * copies
    assert all(abs(sampled_sizes[source] - 1500) <= 10 for source in sources)


def test_upsamples_whole_rows_and_excludes_unweighted_sources(spark):
    rows = [
        (1, "a b", "up"),
        (1, "a b", "up"),
        (None, "c d", "up"),
        (2, "e f g h i j", "unlisted"),
        (3, "k", "zero"),
    ]
    docs = with_clashing_columns(
        table(spark, rows), "copies", "target", "draw", "place"
    )
    mixed_df = mix_sources(
        docs,
        table(spark, [("up", 1.0), ("zero", 0.0), ("absent", 5.0)], WEIGHTS_SCHEMA),
        budget=12,
    )
    assert mixed_df.columns == docs.columns
    assert Counter(sorted_tuples(mixed_df)) == Counter(
        sorted_tuples(docs.where("source = 'up'")) * 2
    )


def test_uses_max_epochs_when_budget_exceeds_all_caps(spark):
    docs = table(spark, [(1, "a b c", "x"), (2, "d", "y")])
    plan_df = plan_mix(
        docs, cyclic_weights(docs, (1.0, 9.0)), budget=1000, max_epochs=2
    )
    assert sorted_tuples(plan_df.select("doc_id", "target", "copies")) == [
        (1, 6.0, 2),
        (2, 2.0, 2),
    ]


def test_empty_input_returns_empty_mix(spark):
    docs = table(spark, [])
    assert records(mix_sources(docs, cyclic_weights(docs, (1.0,)))) == []
