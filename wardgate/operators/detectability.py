"""Classifier two-sample test of whether real and synthetic rows are distinguishable, and by which features.

A logistic regression is trained on each of several feature views and evaluated on held-out rows.
A ROC AUC near 0.5 means that the view cannot distinguish the tables. If the single-column view cannot
but another can, the synthetic table has lost a dependency between columns, however small the
per-column divergences are.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import combinations
from typing import Any

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardgate.execution import (
    cached,
    run_concurrently,
    empty_table,
    materialize,
    summarize,
    summary_table,
)
from wardgate.functions.draws import random_uniform
from wardgate.functions.sql import alias_columns, literal, quoted
from wardgate.functions.times import seconds_between
from wardgate.operators.distributions import compute_kl_divergences
from wardgate.operators.logistic import predict_probability
from wardgate.operators.ordering import OrderedRows, RunningAggregate
from wardgate.operators.rows import aggregate, union_all

REPORT_SCHEMA = """
    feature_view string, feature_count int, train_rows bigint, test_rows bigint, test_auc double,
    test_accuracy double, strongest_feature string, max_column_kl double"""

TEST_FRACTION = 0.25

# Clip z-scores to this magnitude so that a few outliers do not dominate the fit.
_MAX_Z_SCORE = 4

# Approximate limit on feature values per training task (64 MB).
MAX_VALUES_PER_TASK = 2**23


def evaluate_detectability(
    real: DataFrame,
    synthetic: DataFrame,
    numbers: Sequence[str],
    time_columns: Sequence[str],
    seed: int,
) -> DataFrame:
    """Return test metrics per feature view of the numeric and time columns; empty if either input has too few rows.

    For comparison, each row also includes the maximum KL divergence of any single numeric column.
    """
    spark = real.sparkSession
    rows = materialize(
        _label_and_split(real, synthetic, [*numbers, *time_columns], seed),
        "two-samples",
    )
    split_stats = summarize(
        rows,
        parts="size(collect_set((label, held_out)))",
        train_rows="count_if(NOT held_out)",
    )
    if split_stats["parts"] < 4:
        return empty_table(spark, REPORT_SCHEMA)
    z_scores = _z_score_exprs(rows, [*numbers, *time_columns])
    views = _build_feature_views(numbers, time_columns)
    evaluate_views = partial(
        _train_and_test_all, rows, split_stats["train_rows"], z_scores, views
    )
    divergence, results = run_concurrently(
        spark, [partial(_compute_max_divergence, rows, numbers), evaluate_views]
    )
    shared_metrics = {
        "train_rows": split_stats["train_rows"],
        "max_column_kl": divergence,
    }
    report = [
        {"feature_view": view, **shared_metrics, **result}
        for view, result in zip(views, results, strict=True)
    ]
    return summary_table(spark, report, REPORT_SCHEMA)


def _label_and_split(
    real: DataFrame, synthetic: DataFrame, column_names: Sequence[str], seed: int
) -> DataFrame:
    """Union real (label 0) and synthetic (label 1) rows. Split train/test by content so duplicates stay together."""
    columns = [quoted(name) for name in column_names]
    held_out = f"{random_uniform(seed, 'split', ', '.join(columns))} < {TEST_FRACTION} AS held_out"
    labeled_dfs = enumerate([real, synthetic])
    return union_all(
        df.selectExpr(*columns, f"{label}D AS label", held_out)
        for label, df in labeled_dfs
    )


def _z_score_column_name(name: str) -> str:
    return f"{name} score"


def _z_score_exprs(rows: DataFrame, column_names: Sequence[str]) -> dict[str, str]:
    values = [f"double({quoted(name)})" for name in column_names]
    moment_exprs = ", ".join(f"(avg({value}), stddev_pop({value}))" for value in values)
    moments = summarize(rows, moments=f"array({moment_exprs})")["moments"]
    z_scores = {}
    for name, value, (mean, stddev) in zip(column_names, values, moments, strict=True):
        z_score = f"coalesce(({value} - {literal(mean or 0.0)}) / {literal(stddev or 1.0)}, 0D)"
        z_scores[_z_score_column_name(name)] = (
            f"greatest(least({z_score}, {_MAX_Z_SCORE}), -{_MAX_Z_SCORE})"
        )
    return z_scores


def _build_feature_views(
    numbers: Sequence[str], time_columns: Sequence[str]
) -> dict[str, dict[str, str]]:
    z_scores = {
        name: quoted(_z_score_column_name(name)) for name in (*numbers, *time_columns)
    }
    univariate = {
        **z_scores,
        **{
            f"{name} squared": f"{z_score} * {z_score}"
            for name, z_score in z_scores.items()
        },
    }
    interactions = {
        f"{a} with {b}": f"{z_scores[a]} * {z_scores[b]}"
        for a, b in combinations(numbers, 2)
    }
    gaps = {
        f"{a} to {b}": f"coalesce(log1p(abs({seconds_between(quoted(a), quoted(b))})), 0D)"
        for a, b in combinations(time_columns, 2)
    }
    return {
        "single_columns": univariate,
        "number_pairs": {**univariate, **interactions},
        "time_gaps": {**univariate, **gaps},
    }


def _compute_max_divergence(rows: DataFrame, numbers: Sequence[str]) -> float | None:
    unpivoted_df = rows.unpivot(
        "label", [quoted(name) for name in numbers], "column_name", "number"
    )
    samples = unpivoted_df.where("number IS NOT NULL").selectExpr(
        "*", "label = 0 AS is_base", "1L AS weight"
    )
    return summarize(
        compute_kl_divergences(samples, ["column_name"]), greatest="max(kl_divergence)"
    )["greatest"]


def _train_and_test_all(
    rows: DataFrame,
    train_rows: int,
    scores: Mapping[str, str],
    views: Mapping[str, Mapping[str, str]],
) -> list[dict[str, Any]]:
    """Train and evaluate one model per feature view.

    The training set is repartitioned because features are several times larger than the stored rows, making
    the file splits too coarse. Views run sequentially, since each fit caches all its features until it ends.
    """
    num_values = train_rows * max(map(len, views.values()))
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        -(-num_values // MAX_VALUES_PER_TASK),
    )
    with cached(
        rows.where("NOT held_out").drop("held_out").repartition(num_partitions)
    ) as repartitioned_df:
        train, test = (
            df.selectExpr("*", *alias_columns(scores))
            for df in (repartitioned_df, rows.where("held_out"))
        )
        return [_train_and_test(train, test, features) for features in views.values()]


def _train_and_test(
    train: DataFrame, test: DataFrame, features: Mapping[str, str]
) -> dict[str, Any]:
    vector = array_to_vector(F.expr(f"array({', '.join(features.values())})")).alias(
        "features"
    )
    model = LogisticRegression(regParam=0.001, tol=1e-3).fit(
        train.select("label", vector)
    )
    _, top_feature = max(zip(abs(model.coefficients.toArray()), features, strict=True))
    scores = materialize(
        test.select("label", vector).select(
            "label", predict_probability(model).alias("score")
        ),
        "scores",
    )
    return {
        "feature_count": len(features),
        "strongest_feature": top_feature,
        "test_auc": area_under_curve(scores),
        **summarize(
            scores,
            test_rows="count(*)",
            test_accuracy="avg(int((score > 0.5) = (label = 1)))",
        ),
    }


def area_under_curve(scores: DataFrame) -> float | None:
    """Compute the exact ROC AUC from the `score` and binary `label` columns. Tied pairs count as half."""
    counts = aggregate(
        scores, ["score"], zeros="count_if(label = 0)", ones="count_if(label = 1)"
    )
    ranked_df = (
        OrderedRows.of(counts, [], ["score"])
        .with_running(zeros_below=RunningAggregate("sum", "zeros"))
        .rows
    )
    auc_expr = "try_divide(sum(ones * (zeros_below + zeros / 2)), double(sum(ones)) * sum(zeros))"
    return summarize(ranked_df, area=auc_expr)["area"]
