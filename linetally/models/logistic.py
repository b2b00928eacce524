"""Logistic regression that returns the fitted model as a native column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit


def fit_probability(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a model and return a column expression for the probability that ``label_col`` is true.

    Falls back to the Laplace-smoothed positive rate unless both classes are present.
    """
    total, positives = examples.agg(count("*"), count_if(label_col)).first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    training = examples.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01).fit(training)
    weights = zip(model.coefficients.toArray().tolist(), feature_cols, strict=True)
    log_odds = (
        sum(weight * col(feature) for weight, feature in weights) + model.intercept
    )
    return 1 / (1 + exp(-log_odds))
