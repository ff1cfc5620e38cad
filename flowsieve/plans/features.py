"""Feature selection and scaling jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, sqrt

from flowsieve.frames import create_local_dataframe, spread
from flowsieve.functions.arrays import array_literal, to_float32
from flowsieve.functions.verdicts import shown
from flowsieve.models.saved import load_label_names, load_scaler
from flowsieve.operators.centroids import compute_centroids
from flowsieve.operators.cleaning import complete_flows
from flowsieve.operators.labels import decode
from flowsieve.operators.scaling import (
    Scaler,
    find_correlated_features,
    find_features_above_variance,
)
from flowsieve.operators.statistics import (
    CoMoments,
    Moments,
    explode_features,
    moment_aggregates,
)
from flowsieve.schema import FEATURE_COLUMNS, FEATURE_HEADERS, TRAIN
from flowsieve.settings import MINMAX, SCALERS, STANDARD
from flowsieve.sinks.datasets import write_names, write_samples
from flowsieve.sinks.outputs import publish, publish_table
from flowsieve.sources.tables import read_splits, read_table


def variance_filter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 0.0,
) -> DataFrame:
    """Select the features whose variance over the complete flows exceeds ``threshold``.

    Returns one row per feature; ``feature_no`` is a selected feature's new index. Writes ``feature_names``.
    """
    moments = Moments.of(complete_flows(read_table(spark, data_dir, "flows")))
    selected = find_features_above_variance(moments, threshold)
    with publish(spark, output_dir) as output:
        write_names(output, [FEATURE_COLUMNS[index] for index in selected])
    rows = [
        (
            FEATURE_COLUMNS[i],
            i,
            variance,
            i in selected,
            selected.index(i) if i in selected else None,
        )
        for i, variance in enumerate(moments.variance)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "feature string, column_no int, variance double, kept boolean, feature_no int",
    )


def correlation_filter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 0.98,
) -> DataFrame:
    """Drop each feature that is highly correlated with an earlier one, and report its first match.

    Constant features are excluded. Writes the remaining features as ``feature_names``.
    """
    correlations = find_correlated_features(
        CoMoments.of(complete_flows(read_table(spark, data_dir, "flows"))), threshold
    )
    with publish(spark, output_dir) as output:
        write_names(
            output,
            [
                FEATURE_COLUMNS[index]
                for index, _, match in correlations
                if match is None
            ],
        )
    rows = [
        (
            FEATURE_COLUMNS[index],
            max_correlation,
            match is not None,
            None if match is None else FEATURE_COLUMNS[match],
        )
        for index, max_correlation, match in correlations
    ]
    return create_local_dataframe(
        spark,
        rows,
        "feature string, max_correlation double, dropped boolean, first_match string",
    )


def standard_scale_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the complete flows to zero mean and unit variance. Writes the scaler as ``model_features``."""
    return _scale_flows(spark, data_dir, output_dir, STANDARD)


def minmax_scale_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the complete flows to the range 0 to 1. Writes the scaler as ``model_features``."""
    return _scale_flows(spark, data_dir, output_dir, MINMAX)


def _scale_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None, scaler_type: str
) -> DataFrame:
    flows = complete_flows(read_table(spark, data_dir, "flows"))
    moments = Moments.of(flows)
    scaler = Scaler.fit(scaler_type, moments, FEATURE_HEADERS)
    with publish(spark, output_dir) as output:
        output.state(scaler.to_frame(spark), "model_features")
        output.state(moments.to_frame(spark, FEATURE_COLUMNS), "feature_moments")
    return flows.select(
        "flow_id", to_float32(scaler.scale("features")).alias("features")
    )


def check_train_fitted_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit both scalers on the train split only, and report scaled feature statistics for every split.

    Returns one row per split and feature; ``outside_rows`` counts the rows outside the training range, a sign of
    drift. Writes ``standard_scaler`` and ``minmax_scaler``.
    """
    df = read_table(spark, data_dir, "training_rows")
    headers = load_scaler(spark, data_dir).headers
    train_moments = Moments.of(df.filter(col("split_name") == TRAIN))
    standard, minmax = scalers = [
        Scaler.fit(scaler_type, train_moments, headers) for scaler_type in SCALERS
    ]
    with publish(spark, output_dir) as output:
        for scaler_type, scaler in zip(SCALERS, scalers, strict=True):
            output.state(scaler.to_frame(spark), f"{scaler_type}_scaler")

    position = col("position")

    def scale_statistic(statistic: str, scaler: Scaler) -> Column:
        return shown(
            (col(statistic) - array_literal(scaler.center)[position])
            / array_literal(scaler.spread)[position]
        )

    # Scaling is linear, so the raw statistics are scaled instead of every value.
    out_of_range = ~col("value").between(
        array_literal(train_moments.low)[position],
        array_literal(train_moments.high)[position],
    )
    return (
        explode_features(df.filter(lit(train_moments.rows > 0)), "split_name")
        .groupBy("split_name", position)
        .agg(*moment_aggregates(), count_if(out_of_range).alias("outside_rows"))
        .select(
            "split_name",
            array_literal(headers, "string")[position].alias("feature"),
            scale_statistic("mean", standard).alias("scaled_mean"),
            shown(sqrt("variance") / array_literal(standard.spread)[position]).alias(
                "scaled_std"
            ),
            scale_statistic("low", minmax).alias("minmax_low"),
            scale_statistic("high", minmax).alias("minmax_high"),
            "outside_rows",
        )
    )


def unscale_synthetic_attacks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert synthetic attacks back to raw flow units and decode their labels. Writes ``raw_attacks`` as CSV."""
    scaler = load_scaler(spark, data_dir)
    samples = decode(
        read_table(spark, data_dir, "synthetic_attacks"),
        load_label_names(spark, data_dir),
    ).select(
        "sample_id",
        "label",
        lit(1).alias("label_binary"),
        scaler.unscale("features").alias("features"),
    )
    with publish(spark, output_dir) as output:
        write_samples(output, spread(samples), "raw_attacks", scaler.headers)
    return samples.withColumnRenamed("features", "raw_features")


def class_centroids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each training class's centroid and its distance from the benign centroid. Writes ``centroids``."""
    return publish_table(
        compute_centroids(read_splits(spark, data_dir, TRAIN)), output_dir, "centroids"
    )
