"""Weighted source mixing using capped water-filling.

A word budget is allocated to sources by weight. Each source is capped at `max_epochs` epochs, and any excess is
redistributed to the others. For example, a target of 2.4 epochs includes every document twice, then samples a third
copy of documents in seeded hash order, up to 40% of the source's words. A long document at the cutoff may be
replaced by subsequent documents that fit.

The plan is a DataFrame with one row per source, so it scales to any number of sources.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardgate.errors import ConfigurationError
from wardgate.execution import materialize, summarize
from wardgate.functions.sql import literal, literals
from wardgate.llm.frames import flatten_document, word_count, workspace, wrapped
from wardgate.operators.ordering import OrderedRows, RunningAggregate, number_rows
from wardgate.operators.rows import aggregate


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, ordering sources by code point with nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "position"
    )
    return sources.selectExpr(
        "source", f"array({literals(cycle)})[int(position % {len(cycle)})] AS weight"
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's word count (`size`), its source's `source_size` and `target`, and its number of `copies`.

    `weights` has columns `source` and `weight`; sources without a positive weight are not sampled. `budget`
    defaults to the corpus word count; if it cannot be met, every source is sampled up to its cap. Each source's
    sampled word count is within half a document of its target.

    A null source is treated as its own group, and null text has size 0. Duplicate rows are counted individually
    and sampled together. Existing columns with the same names are overwritten.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise ConfigurationError(
            "A mix needs at least one epoch and a budget that is not negative"
        )
    sized_docs = wrapped(
        docs,
        "source",
        f"{word_count('text')} AS size",
        f"xxhash64({seed}L, doc_id, text) AS draw",
    )
    with workspace(docs.sparkSession):
        draws = materialize(
            aggregate(
                sized_docs, ["source", "draw"], size="sum(size)", row_size="max(size)"
            ),
            "draws",
        )
        targets = _compute_targets(draws, weights, budget, max_epochs)
        plan = materialize(
            _join_by_source(targets, _partial_epochs(draws, targets)),
            "mix",
            lasting=True,
        )
    fills_gap = "draw BETWEEN filler.first_draw AND filler.last_draw AND size <= filler.max_size"
    return flatten_document(
        _join_by_source(sized_docs, plan),
        size="size",
        source_size="source_size",
        target="target",
        copies=f"epochs + IF(draw < limit_draw OR {fills_gap}, 1, 0)",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate rows according to `plan_mix`, interleaving sources and copies with a seeded shuffle."""
    planned = plan_mix(
        wrapped(docs, "doc_id", "text", "source"), weights, budget, max_epochs, seed
    )
    replicated = planned.selectExpr(
        "doc_id", "document", "posexplode(array_repeat(TRUE, copies)) AS (epoch, taken)"
    )
    keyed_docs = replicated.selectExpr(
        "document", f"xxhash64({seed}L, doc_id, document.text, epoch) AS place"
    )
    return flatten_document(
        keyed_docs.hint("rebalance", "place").sortWithinPartitions("place")
    )


def _join_by_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    """Left join on `source` with null-safe equality.

    Spark broadcasts a materialized `per_source` if it is small enough, and otherwise splits skewed partitions.
    """
    renamed = per_source.withColumnRenamed("source", "joined_source")
    return df.join(renamed, F.expr("source <=> joined_source"), "left").drop(
        "joined_source"
    )


def _compute_targets(
    draws: DataFrame, weights: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Compute each source's size, target word count and number of full `epochs`."""
    valid_weights = aggregate(
        weights.where("weight > 0 AND NOT isnan(weight)"),
        ["source"],
        weight="double(max(weight))",
    )
    sizes = aggregate(draws, ["source"], source_size="sum(size)")
    sources = materialize(
        _join_by_source(sizes, valid_weights).fillna({"weight": 0.0}), "sources"
    )
    cap = f"double({max_epochs} * source_size)"
    target = f"least({cap}, {literal(_solve_words_per_weight(sources, cap, budget))} * weight)"
    return sources.selectExpr(
        "source",
        "source_size",
        f"{target} AS target",
        f"int(coalesce(try_divide({target}, source_size), 0)) AS epochs",
    )


def _solve_words_per_weight(
    sources: DataFrame, cap: str, budget: float | None
) -> float:
    """Solve for the words allocated per unit of weight, iterating until no more sources reach their caps."""
    words_per_weight = 0.0
    while True:
        is_capped = f"{cap} <= {literal(words_per_weight)} * weight"
        totals = summarize(
            sources,
            corpus="sum(source_size)",
            given=f"sum(IF({is_capped}, {cap}, 0))",
            open_weight=f"sum(IF({is_capped}, 0, weight))",
        )
        if not totals["open_weight"]:
            return words_per_weight
        next_estimate = (
            (totals["corpus"] if budget is None else budget) - totals["given"]
        ) / totals["open_weight"]
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _partial_epochs(draws: DataFrame, targets: DataFrame) -> DataFrame:
    """Select the draws (sampling hashes) that cover the remainder of each source's target after full epochs.

    All draws below the `limit_draw` cutoff are included. `filler` covers the remaining gap with either the cutoff
    draw or subsequent draws no larger than the gap, whichever comes closer to the target.
    """
    gaps = _join_by_source(_with_cumulative_size(draws), targets).selectExpr(
        "*", "target - epochs * source_size - before AS gap"
    )
    at_cutoff = gaps.where("gap > 0 AND gap <= size")
    cutoffs = materialize(
        at_cutoff.selectExpr(
            "source", "gap", "draw AS limit_draw", "size AS limit_size"
        ),
        "limits",
    )
    candidates = _with_cumulative_size(
        _join_by_source(draws, cutoffs).where("draw > limit_draw AND row_size <= gap")
    )
    replacements = aggregate(
        candidates.where("before + size / 2 < gap"),
        ["source"],
        filled="sum(size)",
        stand_ins=_filler_struct("min(draw)", "max(draw)", "max(row_size)"),
    )
    cutoff_is_closer = "limit_size - gap <= abs(gap - coalesce(filled, 0))"
    filler = f"IF({cutoff_is_closer}, {_filler_struct('limit_draw', 'limit_draw', 'limit_size')}, stand_ins) AS filler"
    return _join_by_source(cutoffs, replacements).selectExpr(
        "source", "limit_draw", filler
    )


def _with_cumulative_size(draws: DataFrame) -> DataFrame:
    """Add `before`, the cumulative size of the preceding draws in the same source."""
    return (
        OrderedRows.of(draws, ["source"], ["draw"])
        .with_running(before=RunningAggregate("sum", "size"))
        .rows
    )


def _filler_struct(first_draw: str, last_draw: str, max_size: str) -> str:
    return f"struct({first_draw} AS first_draw, {last_draw} AS last_draw, {max_size} AS max_size)"
