"""Per-feature moments, correlations and missing values of a ``features`` array column."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count_if,
    first,
    isnan,
    posexplode_outer,
    row_number,
    var_pop,
    when,
)

from flowsieve.frames import collect_bounded, create_local_dataframe
from flowsieve.functions.matrices import to_matrix
from flowsieve.functions.numeric import null_to_zero
from flowsieve.operators.folding import tree_aggregate_partitions
from flowsieve.settings import MAX_MODEL_ROWS

TIE_TOLERANCE = 1e-9


def explode_features(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``features`` into one (position, value) row per element."""
    return df.select(
        *passthrough_cols, posexplode_outer("features").alias("position", "value")
    )


def moment_aggregates() -> list[Column]:
    """Return aggregate expressions for the count, mean, population variance, min and max of ``value``.

    For a constant feature, the mean is exactly its value and the variance exactly 0, with no floating-point error.
    """
    min_value = F.min("value").cast("double")
    max_value = F.max("value").cast("double")
    return [
        F.count("value").alias("rows"),
        when(min_value == max_value, min_value).otherwise(avg("value")).alias("mean"),
        when(min_value == max_value, 0.0).otherwise(var_pop("value")).alias("variance"),
        min_value.alias("low"),
        max_value.alias("high"),
    ]


@dataclass(frozen=True)
class Moments:
    """Per-feature moments over ``rows`` rows with no missing values. All arrays are empty for empty input."""

    rows: int
    mean: np.ndarray
    variance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "Moments":
        """Compute the moments of ``features`` in a single pass."""
        stats_df = explode_features(df).groupBy("position").agg(*moment_aggregates())
        feature_stats = sorted(collect_bounded(stats_df, MAX_MODEL_ROWS, "features"))
        columns = [
            np.array([row[name] for row in feature_stats], float)
            for name in ("mean", "variance", "low", "high")
        ]
        return cls(feature_stats[0].rows if feature_stats else 0, *columns)

    @property
    def sample_variance(self) -> np.ndarray:
        """The variance with divisor n - 1; NaN for a single row."""
        return self.variance * (
            self.rows / (self.rows - 1) if self.rows > 1 else np.nan
        )

    def varying(self, threshold: float = 0.0) -> np.ndarray:
        """Return the positions of features with variance above ``threshold``; 0 selects all non-constant features."""
        return np.flatnonzero(
            self.variance > threshold if threshold else self.low < self.high
        )

    def to_frame(self, spark: SparkSession, feature_names: Sequence[str]) -> DataFrame:
        """Return one row per feature with its mean, population standard deviation, min and max."""
        rows = zip(
            feature_names,
            self.mean,
            np.sqrt(self.variance),
            self.low,
            self.high,
            strict=bool(self.rows),
        )
        return create_local_dataframe(
            spark,
            rows,
            "feature string, mean double, deviation double, min double, max double",
        )


@dataclass(frozen=True)
class CoMoments(Moments):
    """Moments together with ``products``, the sums of products of deviations for all pairs of features."""

    products: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "CoMoments":
        """Compute the co-moments of ``features`` in one pass by merging batch matrix products pairwise (Chan et al.)."""
        summary = tree_aggregate_partitions(
            df.select("features"), _summarise_comoments, _merge_comoments
        )
        if summary is None:
            return cls(0, *np.empty((4, 0)), np.empty((0, 0)))
        count, mean, products, min_values, max_values = summary
        is_non_constant = min_values < max_values
        products = products * np.outer(is_non_constant, is_non_constant)
        return cls(
            count, mean, products.diagonal() / count, min_values, max_values, products
        )

    def correlations(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN for pairs involving a constant feature."""
        scale = np.sqrt(
            np.where(self.low < self.high, self.products.diagonal(), np.nan)
        )
        matrix = np.clip(self.products / np.outer(scale, scale), -1.0, 1.0)
        np.fill_diagonal(matrix, scale / scale)
        return matrix


def _summarise_comoments(batches: Iterator[pa.RecordBatch], _: int) -> tuple | None:
    def summarise_batch(batch: pa.RecordBatch) -> tuple:
        values = to_matrix(batch["features"])
        mean = values.mean(axis=0)
        centred = values - mean
        return (
            len(values),
            mean,
            centred.T @ centred,
            values.min(axis=0),
            values.max(axis=0),
        )

    summaries = map(summarise_batch, batches)
    return reduce(_merge_comoments, summaries, next(summaries, None))


def _merge_comoments(left: tuple, right: tuple) -> tuple:
    counts, means, products, min_values, max_values = zip(left, right, strict=True)
    count, delta = sum(counts), means[1] - means[0]
    correction = np.outer(delta, delta) * (counts[0] * counts[1] / count)
    mean = means[0] + delta * (counts[1] / count)
    return (
        count,
        mean,
        sum(products) + correction,
        np.minimum(*min_values),
        np.maximum(*max_values),
    )


def rank_descending(scores: np.ndarray, limit: int, relative: bool = True) -> list[int]:
    """Return the positions of the ``limit`` highest scores, ignoring NaN.

    Scores within ``TIE_TOLERANCE`` of each other, such as those of identical columns, are treated as ties
    and keep their input order, so floating-point error does not affect the ranking.
    """
    remaining = np.flatnonzero(~np.isnan(scores)).tolist()
    ranked = []
    while remaining and len(ranked) < limit:
        max_score = scores[remaining].max()
        tie_threshold = (
            max_score * (1 - TIE_TOLERANCE) if relative else max_score - TIE_TOLERANCE
        )
        ranked.append(
            next(
                position for position in remaining if scores[position] >= tie_threshold
            )
        )
        remaining.remove(ranked[-1])
    return ranked


def top_variance_positions(moments: Moments, limit: int) -> list[int]:
    """Return the positions of the features with the highest sample variance; empty for fewer than two rows."""
    return rank_descending(moments.sample_variance, limit)


def variance_ranking(
    spark: SparkSession, moments: Moments, feature_names: Sequence[str], limit: int
) -> DataFrame:
    """Return (spread_rank, feature, variance, std) for the highest-variance features."""
    variance = moments.sample_variance
    ranked = enumerate(top_variance_positions(moments, limit), start=1)
    rows = [
        (rank, feature_names[position], variance[position], np.sqrt(variance[position]))
        for rank, position in ranked
    ]
    return create_local_dataframe(
        spark, rows, "spread_rank int, feature string, variance double, std double"
    )


def correlation_pairs(
    spark: SparkSession, moments: CoMoments, feature_names: Sequence[str], limit: int
) -> DataFrame:
    """Return the correlation matrix of the highest-variance features in long format, one row per pair."""
    positions = top_variance_positions(moments, limit)
    cells = np.ndenumerate(moments.correlations()[np.ix_(positions, positions)])
    rows = [
        (feature_names[positions[a]], feature_names[positions[b]], a + 1, b + 1, value)
        for (a, b), value in cells
    ]
    return create_local_dataframe(
        spark,
        rows,
        "feature_a string, feature_b string, rank_a int, rank_b int, correlation double",
    )


def label_correlation_ranking(
    df: DataFrame, feature_names: Sequence[str], limit: int
) -> DataFrame:
    """Return the top features by absolute correlation with ``label_binary``, with their pairwise correlations."""
    features_with_label = array_append(
        col("features").cast("array<double>"), col("label_binary").cast("double")
    )
    moments = CoMoments.of(df.select(features_with_label.alias("features")))
    matrix = moments.correlations()
    positions = (
        rank_descending(np.abs(matrix[-1, :-1]), limit, relative=False)
        if moments.rows
        else []
    )
    ranking = [
        (
            rank,
            feature_names[position],
            matrix[-1, position],
            matrix[position, positions],
        )
        for rank, position in enumerate(positions, start=1)
    ]
    schema = "feature_rank int, feature string, label_correlation double, correlations array<double>"
    return create_local_dataframe(df.sparkSession, ranking, schema)


def missing_value_ranking(
    df: DataFrame, feature_names: Sequence[str], top_n: int = 20
) -> DataFrame:
    """Count null (or NaN) and infinite values for each feature and ``label``, ranked by null count.

    ``in_top`` flags the first ``top_n`` columns with nulls, or the first ``top_n`` columns if none has nulls.
    """
    features_with_label = array_append(
        col("features").cast("array<double>"), when(col("label").isNotNull(), 0.0)
    )
    value = col("value")
    counts_df = (
        explode_features(df.withColumn("features", features_with_label))
        .groupBy("position")
        .agg(
            count_if(value.isNull() | isnan(value)).alias("nulls"),
            count_if(F.abs(value) == np.inf).alias("infinities"),
            F.count("*").alias("rows"),
        )
    )
    indexed_names = enumerate([*feature_names, "label"])
    columns_df = create_local_dataframe(
        df.sparkSession, indexed_names, "position int, column_name string"
    )
    null_count = null_to_zero("nulls")
    # An unpartitioned window is safe here because there is only one row per column.
    rank_window = Window.orderBy(null_count.desc(), "position")
    rank = row_number().over(rank_window)
    return columns_df.join(counts_df, "position", "left").select(
        "column_name",
        null_count.alias("null_count"),
        null_to_zero("infinities").alias("infinite_count"),
        rank.alias("missing_rank"),
        (
            (rank <= top_n)
            & ((null_count > 0) | (first(null_count).over(rank_window) == 0))
        ).alias("in_top"),
        null_to_zero("rows").alias("total_rows"),
    )
