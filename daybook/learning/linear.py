"""Linear models fitted with Spark ML and returned as column expressions.

Scoring therefore runs as plain Spark SQL. Coefficients are rounded to remove the floating-point
noise from summing partitions in a nondeterministic order, so scores are reproducible.
"""

import warnings
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DECIMALS = 4


def fit_regression(
    examples: DataFrame, features: Sequence[Column], label: Column, penalty: float
) -> Column | None:
    """Fit a ridge regression and return its prediction of ``label``, or None if there is no data."""
    training = _build_training_data(examples, features, label)
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return None if min_label is None else F.lit(min_label)
    model = LinearRegression(regParam=penalty, solver="normal").fit(training)
    return _linear_predictor(features, model.coefficients.toArray(), model.intercept)


def fit_classifier(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    classes: Sequence,
    penalty: float,
    tolerance: float = 1e-6,
    max_iterations: int = 1000,
) -> Column:
    """Fit a logistic regression and return an array column with a logit for each of ``classes``.

    Training stops once the loss converges within ``tolerance``, and warns if it has not converged
    after ``max_iterations``.

    If the examples contain fewer than two classes, the logits come from the smoothed class priors.
    """
    class_index = F.array_position(F.lit(list(classes)), label) - 1
    training = _build_training_data(examples, features, class_index)
    class_counts = training.agg(
        *(F.count_if(F.col("label") == i) for i in range(len(classes)))
    ).first()
    observed_labels = [float(i) for i, count in enumerate(class_counts) if count]
    if len(observed_labels) < 2:
        return F.array(*(F.log1p(F.lit(count)) for count in class_counts))
    estimator = LogisticRegression(
        family="multinomial", regParam=penalty, tol=tolerance, maxIter=max_iterations
    )
    reindexed_label = (
        F.array_position(F.lit(observed_labels), F.col("label")) - 1
    ).cast("double")
    model = estimator.fit(training.withColumn("label", reindexed_label))
    if model.summary.totalIterations >= max_iterations:
        warnings.warn(
            f"the classifier did not converge in {max_iterations} steps", stacklevel=2
        )
    logits = {
        i: _linear_predictor(features, weights, intercept)
        for i, weights, intercept in zip(
            observed_labels,
            model.coefficientMatrix.toArray(),
            model.interceptVector.toArray(),
            strict=True,
        )
    }
    return F.array(*(logits.get(i, F.lit(float("-inf"))) for i in range(len(classes))))


def softmax_probability(logits: Column, class_logit: Column) -> Column:
    """Return the softmax probability of the class whose logit is ``class_logit``."""
    max_logit = F.array_max(logits)
    sum_exp = F.aggregate(
        logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
    )
    return F.exp(class_logit - max_logit) / sum_exp


def _build_training_data(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    return examples.select(
        vector.alias("features"), label.cast("double").alias("label")
    )


def _linear_predictor(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    terms = (
        feature.cast("double") * round(float(weight), _DECIMALS)
        for feature, weight in zip(features, weights, strict=True)
    )
    return sum(terms, F.lit(round(float(intercept), _DECIMALS)))
