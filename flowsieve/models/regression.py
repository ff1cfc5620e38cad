"""Class-weighted logistic regression on single rows, fitted with Spark ML."""

import warnings

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, col, when

from flowsieve.functions.arrays import array_literal
from flowsieve.models.heads import LinearHead
from flowsieve.operators.census import ExampleCounts

_MAX_ITERATIONS = 1000
_TOLERANCE = 1e-4
# L2 regularisation strength as an equivalent number of examples, so its effect shrinks as the data grows.
_PRIOR_EXAMPLES = 2.0
# Clip the bias, as Spark ML returns an infinite intercept for a single-class training set.
_MAX_BIAS = 30.0


def fit_row_detector(train_df: DataFrame, counts: ExampleCounts) -> LinearHead:
    """Fit a classifier for ``label_binary`` on ``features``, upweighting attacks to balance benign rows."""
    weight = when(col("label_binary") == 1, counts.attack_weight).otherwise(1.0)
    model = _fit_logistic_regression(
        train_df, col("label_binary"), weight, counts.total, "binomial"
    )
    bias = float(np.clip(model.intercept, -_MAX_BIAS, _MAX_BIAS))
    return LinearHead(bias, model.coefficients.toArray().reshape(1, -1))


def fit_type_classifier(
    train_df: DataFrame, class_counts: dict[int, int]
) -> LogisticRegressionModel:
    """Fit a classifier for ``label_id`` with balanced class weights. Classes are indexed in id order."""
    label_ids = sorted(class_counts)
    total = sum(class_counts.values())
    class_index = (
        array_position(array_literal(label_ids, "bigint"), col("label_id")) - 1
    ).cast("int")
    class_weights = array_literal(
        [total / (len(label_ids) * class_counts[label_id]) for label_id in label_ids]
    )
    return _fit_logistic_regression(
        train_df, class_index, class_weights[class_index], total, "multinomial"
    )


def predict_types(
    model: LogisticRegressionModel, label_ids: list[int], df: DataFrame
) -> DataFrame:
    """Add the most probable class as ``predicted_label_id``, and its probability as ``confidence``."""
    scored_df = model.transform(df.withColumn("vector", array_to_vector("features")))
    return scored_df.select(
        *df.columns,
        array_literal(label_ids, "bigint")[col("prediction").cast("int")].alias(
            "predicted_label_id"
        ),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def _fit_logistic_regression(
    train_df: DataFrame, target: Column, weight: Column, row_count: int, family: str
) -> LogisticRegressionModel:
    if not row_count:
        raise ValueError("The train split holds no row to learn from.")
    estimator = LogisticRegression(
        featuresCol="vector",
        labelCol="target",
        weightCol="weight",
        family=family,
        regParam=_PRIOR_EXAMPLES / row_count,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    model = estimator.fit(
        train_df.select(
            array_to_vector("features").alias("vector"),
            target.alias("target"),
            weight.alias("weight"),
        )
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        warnings.warn(
            f"The {family} fit has not converged in {_MAX_ITERATIONS} steps.",
            RuntimeWarning,
            stacklevel=3,
        )
    return model
