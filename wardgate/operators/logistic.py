"""Scoring with a fitted logistic regression model."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardgate.functions.sql import literals


def predict_probability(model: LogisticRegressionModel) -> Column:
    """Compute the probability of label 1 directly from the model coefficients and the `features` column.

    This avoids `model.transform`, which serializes the training summary and the session it references. Spark 4.1
    cannot serialize a session once any of its jobs has used an `Observation`.
    """
    coefficients = F.expr(f"array({literals(model.coefficients.toArray().tolist())})")
    terms = F.zip_with(
        vector_to_array("features"),
        coefficients,
        lambda value, coefficient: value * coefficient,
    )
    return 1 / (
        1
        + F.exp(
            -F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
        )
    )
