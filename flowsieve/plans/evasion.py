"""Jobs that analyze stored synthetic attacks: evasion rates, drift and feature shifts.

Jobs that compare samples with prepared rows accept ``sample_dir`` for samples stored outside ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, flatten, inline_outer, lit

from flowsieve.functions.numeric import null_to_zero, percent
from flowsieve.functions.verdicts import is_flagged, shown
from flowsieve.models.saved import load_detectors, load_scaler
from flowsieve.operators.centroids import compute_drift_by_round
from flowsieve.operators.ordering import number_by_id
from flowsieve.operators.shifts import (
    aggregate_counter_measures,
    pair_with_originals,
    with_largest_shifts,
)
from flowsieve.operators.windows import tumbling_windows
from flowsieve.schema import ROBUST, STAGES, TRAIN
from flowsieve.sinks.outputs import publish_table
from flowsieve.sources.tables import read_splits, read_table


def detection_by_round(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare the row detectors' detection rates on synthetic attacks per feedback round.

    The row with ``round_id`` 0 holds the grand total.
    """
    detectors = load_detectors(spark, model_dir or data_dir, *STAGES)
    detected_cols = [
        is_flagged(detector.row.probability("features")).alias(stage)
        for stage, detector in detectors.items()
    ]
    counts_df = (
        read_table(spark, data_dir, "synthetic_attacks")
        .select("round_id", *detected_cols)
        .rollup("round_id")
        .agg(
            count("*").alias("samples"),
            *[count_if(stage).alias(f"{stage}_detected") for stage in STAGES],
        )
    )
    num_samples, baseline_detected, robust_detected = map(
        col, ("samples", "baseline_detected", "robust_detected")
    )
    return counts_df.withColumns(
        {
            "round_id": null_to_zero("round_id"),
            "baseline_percent": percent(baseline_detected, num_samples),
            "robust_percent": percent(robust_detected, num_samples),
            "fooling_percent": 100 - percent(baseline_detected, num_samples),
            "improvement_percent": percent(
                robust_detected - baseline_detected, baseline_detected
            ),
            "miss_reduction_percent": percent(
                robust_detected - baseline_detected, num_samples - baseline_detected
            ),
        }
    )


def synthetic_attack_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Group each feedback round's samples into tumbling windows and score them with both window detectors.

    Writes ``synthetic_windows``.
    """
    detectors = load_detectors(spark, model_dir or data_dir, *STAGES)
    numbered_df = number_by_id(
        read_table(spark, data_dir, "synthetic_attacks"), ["round_id"], "sample_id"
    )
    first_sample_id = F.min("sample_id").alias("first_sample_id")
    probability_cols = [
        shown(detector.window.probability(flatten("steps"))).alias(
            f"{stage}_probability"
        )
        for stage, detector in detectors.items()
    ]
    windows_df = tumbling_windows(
        numbered_df, ["round_id"], detectors[ROBUST].window.length, first_sample_id
    ).select(
        "round_id",
        "window_no",
        "first_sample_id",
        lit(1).alias("label_binary"),
        "steps",
        *probability_cols,
    )
    return publish_table(windows_df, output_dir, "synthetic_windows")


def synthetic_drift(
    spark: SparkSession, data_dir: str, sample_dir: str | None = None
) -> DataFrame:
    """Measure the samples' distance from their class centroid and from benign traffic, per feedback round."""
    samples_df = read_table(spark, sample_dir or data_dir, "synthetic_attacks")
    return compute_drift_by_round(samples_df, read_splits(spark, data_dir, TRAIN))


def top_feature_shifts(
    spark: SparkSession, data_dir: str, sample_dir: str | None = None
) -> DataFrame:
    """Return the five largest feature shifts between each synthetic attack and its real reference row."""
    shifts_df = with_largest_shifts(
        _read_sample_pairs(spark, data_dir, sample_dir),
        load_scaler(spark, data_dir).headers,
    )
    return shifts_df.select("sample_id", inline_outer("shifts")).drop("counter_measure")


def counter_measures_by_class(
    spark: SparkSession, data_dir: str, sample_dir: str | None = None
) -> DataFrame:
    """Count the countermeasures recommended for the samples' largest feature shifts, per attack class."""
    headers = load_scaler(spark, data_dir).headers
    return aggregate_counter_measures(
        with_largest_shifts(_read_sample_pairs(spark, data_dir, sample_dir), headers),
        headers,
    )


def _read_sample_pairs(
    spark: SparkSession, data_dir: str, sample_dir: str | None
) -> DataFrame:
    samples_df = read_table(spark, sample_dir or data_dir, "synthetic_attacks")
    return pair_with_originals(samples_df, read_table(spark, data_dir, "training_rows"))
