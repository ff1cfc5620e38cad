"""Flow profiling jobs: summary statistics, missing values, class distribution, variance and correlations."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowsieve.frames import run_concurrently, create_local_dataframe
from flowsieve.models.saved import load_scaler
from flowsieve.operators.cleaning import (
    clean_rows,
    complete_flows,
    count_duplicates,
    labelled_flows,
    pack_features,
)
from flowsieve.operators.labels import (
    clean_label,
    label_counts,
    label_frequency_order,
    top_labels_with_other,
)
from flowsieve.operators.quantiles import (
    QUARTILES,
    approximate_summary,
    exact_quantiles,
)
from flowsieve.operators.sampling import sample_and_count
from flowsieve.operators.statistics import (
    CoMoments,
    Moments,
    correlation_pairs,
    label_correlation_ranking,
    missing_value_ranking,
    top_variance_positions,
    variance_ranking,
)
from flowsieve.schema import FEATURE_COLUMNS, TRAIN
from flowsieve.settings import PLOT_SAMPLE_ROWS, SEED
from flowsieve.sinks.outputs import Output, publish
from flowsieve.sources.tables import read_splits, read_table
from flowsieve.storage import materialize

_SUMMARY_SCHEMA = (
    "feature string, clean_rows bigint, duplicate_rows bigint, "
    "mean double, std double, min double, p25 double, p50 double, p75 double, max double"
)
_OVERVIEW_SCHEMA = (
    "rows bigint, columns int, duplicate_rows bigint, null_values bigint, columns_with_nulls int, "
    "widest_features array<struct<feature: string, std: double>>"
)
_TOP_SPREAD_FEATURE_COUNT = 10


def profile_clean_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the flows and compute each feature's exact mean, standard deviation, min, max and quartiles.

    ``duplicate_rows`` counts the clean flows that became duplicates when cast to float32. Writes
    ``numeric_summary``, ``null_counts``, ``label_distribution`` and an ``overview``.
    """
    clean_df = materialize(
        clean_rows(labelled_flows(read_table(spark, data_dir, "flows")), "flow_id")
    )
    with publish(spark, output_dir) as output:
        return write_profile(output, clean_df, FEATURE_COLUMNS)


def write_profile(
    output: Output, clean_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Write the profiling report for materialized clean rows, and return its numeric summary."""
    spark, row_count = output.spark, clean_df.count()
    output.export(
        label_counts(clean_df).orderBy(*label_frequency_order()),
        "label_distribution.csv",
    )
    moments, quartiles, duplicate_count = run_concurrently(
        spark,
        lambda: Moments.of(clean_df),
        lambda: (
            exact_quantiles(
                clean_df, row_count, len(feature_names), list(QUARTILES.values())
            )
            if row_count
            else []
        ),
        lambda: count_duplicates(clean_df),
    )
    stddev = np.sqrt(moments.sample_variance)
    summary_rows = [
        (
            feature_names[i],
            row_count,
            duplicate_count,
            moments.mean[i],
            stddev[i],
            moments.low[i],
            *feature_quartiles,
            moments.high[i],
        )
        for i, feature_quartiles in enumerate(quartiles)
    ]
    summary = create_local_dataframe(spark, summary_rows, _SUMMARY_SCHEMA)
    # Clean rows contain no nulls, so the null counts do not require a scan.
    column_rows = [
        (rank, name, 0) for rank, name in enumerate([*feature_names, "label"], start=1)
    ]
    null_counts = create_local_dataframe(
        spark, column_rows, "missing_rank int, column_name string, null_count bigint"
    )
    top_variance_features = [
        (feature_names[i], stddev[i])
        for i in top_variance_positions(moments, _TOP_SPREAD_FEATURE_COUNT)
    ]
    overview = create_local_dataframe(
        spark,
        [(row_count, len(column_rows), duplicate_count, 0, 0, top_variance_features)],
        _OVERVIEW_SCHEMA,
    )
    output.export(summary.coalesce(1), "numeric_summary.csv")
    output.export(null_counts.coalesce(1), "null_counts.csv")
    output.export(overview, "overview.json")
    return summary


def approx_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the complete flows in a single scan, with exact moments and approximate quartiles."""
    return approximate_summary(
        complete_flows(read_table(spark, data_dir, "flows")), FEATURE_COLUMNS
    )


def missing_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the raw flow columns by missing value count. Writes ``null_counts`` as CSV.

    Infinite values are counted separately, and ``in_top`` flags up to twenty top-ranked columns for plotting.
    """
    flows = pack_features(read_table(spark, data_dir, "flows"))
    with publish(spark, output_dir) as output:
        ranking = output.table(
            missing_value_ranking(flows, FEATURE_COLUMNS), "missing_values"
        )
        output.report(ranking, "null_counts.csv", ["missing_rank"])
    return ranking


def label_shares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, top: int = 8
) -> DataFrame:
    """Compute the percentage of flows in each top class and in the rest combined. Writes ``label_distribution``."""
    labels = read_table(spark, data_dir, "flows").select(clean_label().alias("label"))
    with publish(spark, output_dir) as output:
        counts = output.table(label_counts(labels), "label_counts")
        output.export(
            counts.orderBy(*label_frequency_order()), "label_distribution.csv"
        )
    return top_labels_with_other(counts, top)


def top_spread_features(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Rank the features with the largest sample variance over all complete flows."""
    moments = Moments.of(complete_flows(read_table(spark, data_dir, "flows")))
    return variance_ranking(spark, moments, FEATURE_COLUMNS, top)


def sampled_variance_ranking(
    spark: SparkSession,
    data_dir: str,
    top: int = 15,
    size: int = PLOT_SAMPLE_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Rank features by variance on the same sample as ``sample_flows``, so the ranking matches plots of it."""
    flows = complete_flows(read_table(spark, data_dir, "flows"))
    moments = Moments.of(sample_and_count(flows, ["flow_id"], size, seed)[0])
    ranking = variance_ranking(spark, moments, FEATURE_COLUMNS, top)
    return ranking.withColumn("sample_rows", lit(moments.rows).cast("bigint"))


def top_feature_correlations(
    spark: SparkSession, data_dir: str, top: int = 15
) -> DataFrame:
    """Compute the correlation matrix of the highest-variance features, with one row per ordered pair."""
    moments = CoMoments.of(complete_flows(read_table(spark, data_dir, "flows")))
    return correlation_pairs(spark, moments, FEATURE_COLUMNS, top)


def label_correlations(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Find the training features most correlated with the attack label, and their pairwise correlations."""
    return label_correlation_ranking(
        read_splits(spark, data_dir, TRAIN), load_scaler(spark, data_dir).headers, top
    )
