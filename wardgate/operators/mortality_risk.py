"""Logistic regression for in-hospital mortality, used to check that the validated data carries clinical signal."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardgate.execution import materialize, summarize
from wardgate.functions.sql import literal
from wardgate.operators.clinical import VITAL_SIGNS
from wardgate.operators.logistic import predict_probability
from wardgate.operators.rows import aggregate

CATEGORICAL_COLUMNS = ("gender", "admission_type", "admission_service")
ENCOUNTER_COLUMNS = ("admit_datetime", "age", *CATEGORICAL_COLUMNS, "expired_flag")

# Plausible (minimum, typical, maximum) per feature. Contracts have no range checks, so data entry errors and
# detached-sensor readings reach the model. They are treated as missing, and nulls are imputed with the typical value.
PLAUSIBLE_RANGES = {
    "age": (0, 60, 115),
    "heart_rate": (20, 88, 250),
    "respiratory_rate": (3, 19, 70),
    "spo2": (50, 95, 100),
    "sbp": (40, 120, 280),
    "dbp": (20, 70, 180),
}

_CATEGORY_HASH_BUCKETS = 256
_L2_PENALTY = 0.002


def _plausible_value_expr(name: str) -> str:
    low, _, high = PLAUSIBLE_RANGES[name]
    return f"IF({name} >= {low} AND {name} <= {high}, double({name}), NULL)"


def _centered_value_expr(name: str) -> str:
    _, typical, _ = PLAUSIBLE_RANGES[name]
    return f"coalesce({_plausible_value_expr(name)} - {typical}, 0D)"


def stay_features(encounters: DataFrame, readings: DataFrame) -> DataFrame:
    """Build one feature row per encounter: categorical columns plus centered age and mean vital signs."""
    mean_vitals = aggregate(
        readings,
        ["encounter_id"],
        **{name: f"avg({_plausible_value_expr(name)})" for name in VITAL_SIGNS},
    )
    return encounters.join(mean_vitals, "encounter_id", "left").selectExpr(
        "encounter_id",
        "admit_datetime",
        "expired_flag",
        *CATEGORICAL_COLUMNS,
        *(f"{_centered_value_expr(name)} AS {name}" for name in PLAUSIBLE_RANGES),
    )


def predict_mortality_risk(
    encounters: DataFrame, readings: DataFrame, split_at: datetime
) -> DataFrame:
    """Train on the encounters admitted before `split_at` and predict `risk` for the rest.

    Unless the training set has both classes, `risk` falls back to its mortality rate, or 0 if it is empty.
    """
    features = materialize(stay_features(encounters, readings), "stay-features")
    hasher = FeatureHasher(
        numFeatures=_CATEGORY_HASH_BUCKETS,
        inputCols=list(CATEGORICAL_COLUMNS),
        outputCol="categories",
    )
    assembler = VectorAssembler(
        inputCols=[*PLAUSIBLE_RANGES, "categories"], outputCol="features"
    )
    examples = assembler.transform(hasher.transform(features)).selectExpr(
        "*", "double(expired_flag) AS label"
    )
    train_df = examples.where(f"admit_datetime < {literal(split_at)}")
    test_df = examples.where(f"admit_datetime >= {literal(split_at)}")
    mortality_rate = summarize(train_df, share="coalesce(avg(label), 0D)")["share"]
    if not 0 < mortality_rate < 1:
        return test_df.select(
            "encounter_id", "expired_flag", F.lit(mortality_rate).alias("risk")
        )
    model = LogisticRegression(regParam=_L2_PENALTY, tol=1e-4).fit(train_df)
    return test_df.select(
        "encounter_id", "expired_flag", predict_probability(model).alias("risk")
    )
