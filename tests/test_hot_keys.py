"""Tests that joins retaining all rows of a hot key use AQE skew handling if the other side is too large to broadcast."""

import pytest

from wardgate.execution import materialize
from wardgate.operators.clinical import STAY_COLUMNS, enrich_with_encounters
from wardgate.operators.components import find_connected_components
from wardgate.operators.quantiles import find_extreme_outliers
from wardgate.operators.telemetry import fit_duration_models

ROWS = 30_000


@pytest.fixture
def skewed(spark, setting):
    """Return a DataFrame where a third of the rows share one key, with AQE thresholds lowered to treat it as skewed."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1KB")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16KB")
    return spark.range(ROWS, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 'hot', string(id % 1000)) AS key"
    )


def assert_skew_join_applied(result_df, expected_count):
    assert len(result_df.collect()) == expected_count
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_encounter_enrichment_uses_skew_join(skewed):
    readings_df = skewed.selectExpr(
        "key AS encounter_id", "timestamp_seconds(id) AS event_timestamp"
    )
    null_columns = [f"timestamp(NULL) AS {name}" for name in STAY_COLUMNS]
    encounters_df = materialize(
        readings_df.select("encounter_id").distinct().selectExpr("*", *null_columns),
        "stays",
    )
    assert_skew_join_applied(enrich_with_encounters(readings_df, encounters_df), ROWS)


def test_outlier_detection_uses_skew_join(skewed):
    values_df = skewed.selectExpr("key", "id", "IF(id = 3, 1e9, double(id)) AS x")
    assert_skew_join_applied(find_extreme_outliers(values_df, ["key"], "x"), 1)


def test_duration_models_use_skew_join(skewed):
    runs_df = skewed.selectExpr(
        "key AS job_id",
        "id AS records_ingested",
        "0 AS records_failed",
        "timestamp_seconds(0) AS started_at",
        "timestamp_seconds(id + 1) AS ended_at",
    )
    assert_skew_join_applied(fit_duration_models(runs_df), 1001)


def test_connected_components_use_skew_join(skewed, many_partitions):
    assert_skew_join_applied(
        find_connected_components(skewed.selectExpr("key", "concat('patient', id)")),
        ROWS + 1001,
    )
