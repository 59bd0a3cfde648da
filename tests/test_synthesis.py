import json
import math
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from tests.samples import utc_datetime, raw, stay, table
from tests.support import run_duckdb_query, records, sorted_tuples
from wardgate.catalog import LogicalType
from wardgate.errors import WardgateError
from wardgate.jobs.profiling import profile_and_synthesize
from wardgate.operators import value_pools
from wardgate.operators.batching import resample
from wardgate.operators.clinical import VITAL_SIGNS
from wardgate.operators.detectability import area_under_curve
from wardgate.operators.profiling import value_counts
from wardgate.operators.synthesis import synthesize_like
from wardgate.operators.validation import clean, validate
from wardgate.plans.hospital import ENCOUNTERS, READINGS
from wardgate.plans.synthetic import queries
from wardgate.sources.tables import read_source


def assert_similar_distributions(
    synthetic_pdf, real_pdf, categorical_columns, numeric_columns
):
    tolerance = 3 / math.sqrt(len(synthetic_pdf))
    assert (
        len(synthetic_pdf) == 2 * len(real_pdf) and not synthetic_pdf.isna().any().any()
    )
    for column in categorical_columns:
        assert set(synthetic_pdf[column]) <= set(real_pdf[column])
        proportions = [
            pdf[column].value_counts(normalize=True)
            for pdf in (synthetic_pdf, real_pdf)
        ]
        assert proportions[0].sub(proportions[1], fill_value=0).abs().max() <= tolerance
    for column in numeric_columns:
        assert abs(
            synthetic_pdf[column].mean() - real_pdf[column].mean()
        ) <= 2 * tolerance * real_pdf[column].std(ddof=0)


def test_shuffled_and_split_pools_sample_same_values_as_broadcast_pools(
    spark, setting, monkeypatch
):
    values = ["hot"] * 600 + [f"v{i}" for i in range(300)] + [None] * 100

    def sample_from_pool():
        counts_df = value_counts({"t": table(spark, zip(values), "x string")})
        pool = value_pools.value_pools(
            counts_df, {("t", "x"): LogicalType.STR}, len(values)
        )["t", "x"]
        return sorted_tuples(pool.draw(spark.range(9000), "x", 1, "id"))

    monkeypatch.setattr(value_pools, "ROWS_PER_BUCKET", 100)
    broadcast_sample = sample_from_pool()
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(value_pools, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(value_pools, "MAX_STRETCHES_PER_ROW", 50)
    assert sample_from_pool() == broadcast_sample
    sample_counts = Counter(value for _, value in broadcast_sample)
    assert [row_id for row_id, _ in broadcast_sample] == list(range(9000))
    assert set(sample_counts) == set(values) - {None} and sample_counts[
        "hot"
    ] == pytest.approx(6000, abs=200)


def test_synthetic_rows_depend_on_seed_not_input_order(spark):
    encounters = [stay(f"ab_{i % 10}", age=str(20 + i)) for i in range(30)] + [
        stay("ENC001", age="?")
    ]

    def synthesize_rows(rows, seed):
        return sorted_tuples(
            synthesize_like(
                clean(raw(spark, ENCOUNTERS, rows), ENCOUNTERS.contract),
                ENCOUNTERS,
                seed=seed,
            )
        )

    baseline = synthesize_rows(encounters, 1)
    assert (
        baseline
        == synthesize_rows(encounters[::-1], 1)
        != synthesize_rows(encounters, 2)
    )
    assert {row[0] for row in baseline} == {f"ab_{i}" for i in range(1, 63)}
    assert all(
        timedelta(0)
        <= row[2] - utc_datetime("2025-03-01T08:00:00")
        < timedelta(hours=1)
        for row in baseline
    )
    assert {row[3] for row in baseline} == {None}


def test_synthetic_encounters_match_real_distributions(spark, medium_data):
    real_pdf = run_duckdb_query(
        medium_data, "SELECT clean.* FROM checked_encounters WHERE NOT is_refresh"
    ).to_pandas()
    synthetic_pdf = (
        queries.synthesize_encounters(spark, medium_data).toArrow().to_pandas()
    )
    assert_similar_distributions(
        synthetic_pdf,
        real_pdf,
        ["patient_id", "gender", "location", "expired_flag"],
        ["age", "los_days"],
    )
    assert set(synthetic_pdf.encounter_id) == {
        f"ENC{i + 1:09}" for i in range(len(synthetic_pdf))
    }


def test_synthetic_readings_are_valid_with_matching_marginals_and_independent_columns(
    spark, medium_data
):
    real_pdf = run_duckdb_query(
        medium_data, "SELECT * FROM accepted_readings"
    ).to_pandas()
    synthetic_df = queries.synthesize_vitals(spark, medium_data)
    synthetic_pdf = synthetic_df.toArrow().to_pandas()
    assert_similar_distributions(
        synthetic_pdf,
        real_pdf,
        ["encounter_id", "signal_quality", "device_status"],
        VITAL_SIGNS,
    )
    assert (
        real_pdf.sbp.corr(real_pdf.dbp) > 0.5
        and abs(synthetic_pdf.sbp.corr(synthetic_pdf.dbp)) < 0.03
    )
    assert (
        synthetic_pdf.event_id.is_unique
        and synthetic_pdf.event_id.min() == "EVT00000000001"
    )
    string_df = synthetic_df.selectExpr(
        *(f"string({column}) AS {column}" for column in synthetic_df.columns)
    )
    assert validate(string_df, READINGS.contract).failed().count() == 0


def test_profiling_writes_profile_loadable_synthetic_table_and_report(spark, out):
    df = raw(
        spark, ENCOUNTERS, [stay(f"ENC{i:03}", age=str(20 + i)) for i in range(50)]
    )
    report = {
        entry["column_name"]: entry
        for entry in profile_and_synthesize(spark, [(ENCOUNTERS, df)], out)
    }
    profile = json.loads(Path(f"{out}/profiles/encounter_master.json").read_text())
    assert (profile["row_count"], profile["columns"]["age"]["mean"]) == (50, 44.5)
    assert profile["columns"]["los_days"]["top_values"] == {"<NULL>": 1.0}
    assert (
        report["age"]["kl_divergence"] >= 0
        and report["gender"]["kl_divergence"] is None
    )
    assert json.loads(Path(f"{out}/summaries/similarity_report.json").read_text())[
        "columns"
    ] == list(report.values())
    assert (
        validate(
            read_source(spark, f"{out}/synthetic", ENCOUNTERS), ENCOUNTERS.contract
        )
        .accepted()
        .count()
        == 100
    )


def test_synthetic_tables_have_low_kl_divergence_for_all_sources(spark, medium_data):
    report = records(queries.profile_synthesize_compare(spark, medium_data))
    assert len(report) == 52 and all(
        entry["synthetic_rows"] == 2 * entry["real_rows"] for entry in report
    )
    divergences = [
        entry["kl_divergence"] for entry in report if entry["kind"] == "numeric"
    ]
    assert len(divergences) == 9 and all(
        0 <= divergence < 1 for divergence in divergences
    )


def test_synthetic_readings_are_detectable_only_by_cross_column_features(
    spark, medium_data
):
    views = {
        view["feature_view"]: view
        for view in records(queries.synthetic_detectability(spark, medium_data))
    }
    assert views["single_columns"]["test_auc"] == pytest.approx(0.5, abs=0.03)
    assert (
        views["number_pairs"]["test_auc"] > 0.8
        and views["time_gaps"]["test_auc"] > 0.99
    )
    assert views["number_pairs"]["strongest_feature"] == "sbp with dbp"
    assert views["number_pairs"]["max_column_kl"] < 0.05


def test_change_feed_has_expected_operation_mix_and_row_images(spark, medium_data):
    query = (
        "SELECT event_id, heart_rate, respiratory_rate FROM @current(accepted_readings)"
    )
    real_rows = sorted_tuples(run_duckdb_query(medium_data, query))
    feed = sorted_tuples(queries.assign_change_operations(spark, medium_data))
    for (key, heart_rate, resp_rate), (event_id, operation, *values) in zip(
        real_rows, feed, strict=True
    ):
        images = {
            "INSERT": [None, None, heart_rate, resp_rate],
            "UPDATE": [heart_rate, resp_rate, heart_rate + 3, resp_rate + 1],
        }
        assert (event_id, values) == (key, images.get(operation, [None] * 4))
    proportions = {
        operation: count / len(feed)
        for operation, count in Counter(row[1] for row in feed).items()
    }
    assert proportions == pytest.approx(
        {"INSERT": 0.6, "UPDATE": 0.3, "DELETE": 0.1}, abs=3 / math.sqrt(len(feed))
    )


@pytest.mark.parametrize("total", [40, 3000, 50_000])
def test_resample_has_requested_size_and_expected_duplicate_rate(spark, total):
    sample = sorted_tuples(resample(spark.range(total), 2000, 5, "id"))
    sampled_ids = [row_id for _, row_id in sample]
    assert [sample_index for sample_index, _ in sample] == list(range(2000))
    assert len(set(sampled_ids)) == pytest.approx(
        total * (1 - (1 - 1 / total) ** 2000), abs=50
    )
    assert sum(sampled_ids) / 2000 == pytest.approx((total - 1) / 2, rel=0.06)


def test_resample_is_independent_of_input_partitioning(spark, medium_data, setting):
    sample = sorted_tuples(queries.resample_with_replacement(spark, medium_data))
    setting("spark.sql.files.maxPartitionBytes", "30000")
    assert (
        sorted_tuples(queries.resample_with_replacement(spark, medium_data)) == sample
    )
    assert len(sample) == 5000 and {row[1:] for row in sample} <= set(
        sorted_tuples(read_source(spark, medium_data, READINGS))
    )


def test_resample_handles_empty_input(spark):
    assert resample(spark.range(0), 10, 5).count() == 0


def test_resample_raises_when_too_few_rows_are_sampled(spark):
    with pytest.raises(WardgateError, match="too few rows"):
        resample(spark.range(100_000), 10, 5, identity="0")


def test_auc_is_exact_for_tied_and_near_equal_scores(spark, many_partitions):
    scores_df = spark.range(200).selectExpr(
        "0.5D + (id DIV 2) / 1e9 AS score", "int(id % 3 = 0 OR id > 150) AS label"
    )
    negatives, positives = (
        [score for score, label in sorted_tuples(scores_df) if label == target]
        for target in (0, 1)
    )
    u_statistic = sum(
        (positive > negative) + (positive == negative) / 2
        for positive in positives
        for negative in negatives
    )
    assert area_under_curve(scores_df) == pytest.approx(
        u_statistic / len(positives) / len(negatives)
    )
