"""Class centroids and the drift of synthetic attacks from them.

The input is first aggregated to one row per class and feature; all later steps use those aggregates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, var_pop, when

from flowsieve.functions.arrays import collect_in_order
from flowsieve.functions.numeric import null_to_zero
from flowsieve.operators.statistics import explode_features

# Penalty weights for the attacker's distance from its class centroid and from the benign mean.
CLASS_ERROR_WEIGHT = 0.15
BENIGN_ERROR_WEIGHT = 0.05


def compute_centroids(df: DataFrame) -> DataFrame:
    """Compute each class's centroid and its mean squared distance from the benign mean."""
    return (
        _class_means(df)
        .groupBy("label_id", "label_binary")
        .agg(
            F.max("class_rows").alias("class_rows"),
            collect_in_order("class_mean", "position").alias("centroid"),
            avg(_squared(col("class_mean") - col("benign_mean"))).alias("benign_gap"),
        )
    )


def compute_drift_by_round(samples_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the samples' distance from their class centroids and from the benign mean for each feedback round."""
    centroids_df = _class_means(train_df)
    benign_means_df = centroids_df.select("position", "benign_mean").distinct()
    sample_stats_df = (
        explode_features(samples_df, "round_id", "label_id")
        .groupBy("round_id", "label_id", "position")
        .agg(
            count("*").alias("rows"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
        )
        .join(
            centroids_df.select("label_id", "position", "class_mean"),
            ["label_id", "position"],
            "left",
        )
    )
    row_count, mean = col("rows"), col("mean")
    # Mean squared distance from the centroid = variance + (sample mean - centroid)^2.
    squared_error = row_count * (col("variance") + _squared(mean - col("class_mean")))
    feature_stats_df = sample_stats_df.groupBy("round_id", "position").agg(
        F.sum(row_count).alias("samples"),
        null_to_zero(F.sum(when(col("class_mean").isNotNull(), row_count))).alias(
            "matched"
        ),
        F.sum(squared_error).alias("squared_error"),
        (F.sum(row_count * mean) / F.sum(row_count)).alias("mean"),
    )
    errors_df = (
        feature_stats_df.join(benign_means_df, "position", "left")
        .groupBy("round_id")
        .agg(
            F.max("samples").alias("samples"),
            F.max("matched").alias("matched"),
            try_divide(F.sum("squared_error"), F.sum("matched")).alias("class_error"),
            null_to_zero(avg(_squared(mean - col("benign_mean")))).alias(
                "benign_error"
            ),
        )
    )
    penalty = CLASS_ERROR_WEIGHT * col("class_error") + BENIGN_ERROR_WEIGHT * col(
        "benign_error"
    )
    return errors_df.withColumn("penalty", penalty)


def _class_means(df: DataFrame) -> DataFrame:
    totals_df = (
        explode_features(df, "label_id", "label_binary")
        .groupBy("label_id", "position")
        .agg(
            F.max("label_binary").alias("label_binary"),
            count("*").alias("class_rows"),
            F.sum("value").alias("total"),
        )
    )

    def sum_over_benign(column: str) -> Column:
        return F.sum(when(col("label_binary") == 0, col(column))).over(
            Window.partitionBy("position")
        )

    return totals_df.withColumns(
        {
            "class_mean": col("total") / col("class_rows"),
            "benign_mean": sum_over_benign("total") / sum_over_benign("class_rows"),
        }
    )


def _squared(value: Column) -> Column:
    return value * value
