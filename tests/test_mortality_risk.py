import pandas as pd
import pytest

from tests.samples import utc_datetime, raw, make_vitals_record, stay
from tests.support import run_duckdb_query, sorted_tuples
from wardgate.operators.mortality_risk import predict_mortality_risk
from wardgate.operators.versions import get_current_rows
from wardgate.plans.clinical.queries import mortality_risk_model
from wardgate.plans.hospital import ENCOUNTERS, READINGS

LATER_ADMISSION = {"admit_datetime": "2025-08-01"}


def compute_risk_scores(spark, encounters):
    encounters_df = get_current_rows(raw(spark, ENCOUNTERS, encounters), ENCOUNTERS)
    readings_df = get_current_rows(
        raw(
            spark, READINGS, [make_vitals_record(encounter_id="young", heart_rate="0")]
        ),
        READINGS,
    )
    return {
        key: risk
        for key, _, risk in sorted_tuples(
            predict_mortality_risk(
                encounters_df, readings_df, utc_datetime("2025-07-01")
            )
        )
    }


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_holdout_auc_exceeds_age_only_baseline(spark, large_data):
    encounters = run_duckdb_query(
        large_data, "SELECT * FROM @current(accepted_encounters)"
    ).to_pandas()
    is_holdout = encounters.admit_datetime >= "2025-07-01"
    scored = (
        mortality_risk_model(spark, large_data).toArrow().to_pandas().merge(encounters)
    )
    assert sorted(scored.encounter_id) == sorted(encounters.encounter_id[is_holdout])
    assert (
        area_under_curve(scored.risk, scored.expired_flag)
        > area_under_curve(scored.age, scored.expired_flag) + 0.05
    )
    assert scored.risk.mean() == pytest.approx(
        encounters.expired_flag[~is_holdout].mean(), abs=0.03
    )


def test_holdout_labels_do_not_leak_into_scores(spark):
    train_rows = [
        stay(str(age), age=str(age), expired_flag=str(age > 70 or age == 40))
        for age in range(20, 90, 2)
    ]

    def score_with_label(label):
        young = stay(
            "young",
            age="25",
            expired_flag=label,
            admission_service="UNSEEN",
            **LATER_ADMISSION
        )
        return compute_risk_scores(
            spark,
            [
                *train_rows,
                young,
                stay("old", age="85", admission_type=None, **LATER_ADMISSION),
            ],
        )

    scores = score_with_label("False")
    assert scores == pytest.approx(score_with_label("True"))
    assert 0 < scores["young"] < scores["old"] < 1


def test_risk_is_zero_when_training_data_has_no_deaths(spark):
    assert compute_risk_scores(spark, [stay("a"), stay("b", **LATER_ADMISSION)]) == {
        "b": 0.0
    }
