"""Fit a logistic regression with MLlib and return it as a plain column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_REG_PARAM = 1e-3
# Clipping the log-odds keeps every probability strictly between 0 and 1.
_MAX_LOG_ODDS = 12.0
# Partial sums are merged in nondeterministic order; rounding the coefficients keeps the resulting
# floating-point noise out of predictions.
_DECIMALS = 6


def fit_logistic_regression(
    training_df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a boolean label on non-null features and return a column expression for its probability.

    If the training data does not contain both classes, return the positive rate with add-one smoothing.
    """
    feature_vector = array_to_vector(F.array(*features).cast("array<double>"))
    examples = training_df.select(
        feature_vector.alias("features"), F.col(label_col).cast("double").alias("label")
    ).persist()
    try:
        row_count, positive_count = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if positive_count in (0, row_count):
            return F.lit((positive_count + 1) / (row_count + 2))
        model = LogisticRegression(regParam=_REG_PARAM, tol=1e-5).fit(examples)
    finally:
        examples.unpersist()

    intercept, *weights = (
        round(float(value), _DECIMALS)
        for value in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (weight * feature for weight, feature in zip(weights, features, strict=True)),
        F.lit(intercept),
    )
    return 1 / (
        1
        + F.exp(
            -F.least(F.greatest(log_odds, F.lit(-_MAX_LOG_ODDS)), F.lit(_MAX_LOG_ODDS))
        )
    )
