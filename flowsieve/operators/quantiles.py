"""Per-feature quantiles, computed approximately with Spark's sketch or exactly with radix selection.

Spark's exact ``percentile`` collects all distinct values of a column in a single task. Radix selection
instead locates a 32-bit float with two histograms: one over the high 16 bits, then one over the low 16
bits within the few bins that contain a target rank. Only counts are shuffled, never the values.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    percentile_approx,
    shiftright,
    sqrt,
    try_divide,
)

from flowsieve.frames import collect_bounded, create_local_dataframe
from flowsieve.functions.arrays import array_literal
from flowsieve.functions.matrices import to_matrix
from flowsieve.operators.ordering import with_row_offsets
from flowsieve.operators.statistics import explode_features, moment_aggregates

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_SKETCH_ACCURACY = 2000
_HALF_BITS = 16
_SIGN_BIT = np.uint32(1 << 31)


def approximate_summary(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Return count, mean, sample stddev, min, max and quartiles per feature, with at most 0.05% rank error."""
    quartiles = percentile_approx(
        "value", list(QUARTILES.values()), _SKETCH_ACCURACY
    ).alias("quartiles")
    count = col("rows")
    return (
        explode_features(df)
        .groupBy("position")
        .agg(*moment_aggregates(), quartiles)
        .select(
            array_literal(feature_names, "string")[col("position")].alias("feature"),
            count.alias("value_count"),
            "mean",
            sqrt(col("variance") * try_divide(count, count - 1)).alias("std"),
            col("low").alias("min"),
            *[
                col("quartiles")[index].alias(name)
                for index, name in enumerate(QUARTILES)
            ],
            col("high").alias("max"),
        )
    )


def exact_quantiles(
    df: DataFrame, row_count: int, num_features: int, probabilities: Sequence[float]
) -> np.ndarray:
    """Return a (feature, probability) matrix of linearly interpolated quantiles of float32 ``features``."""
    fractional_ranks = np.array(probabilities) * (row_count - 1)
    ranks = np.concatenate(
        [np.floor(fractional_ranks), np.ceil(fractional_ranks)]
    ).astype(np.int64)
    # Each search tracks the bit prefix resolved so far (initially the feature position) and the target rank
    # among the values with that prefix.
    prefixes = np.repeat(np.arange(num_features), len(ranks))
    ranks = np.tile(ranks, num_features)
    for remaining_bits in (_HALF_BITS, 0):
        prefixes, ranks = _radix_select_pass(df, prefixes, ranks, remaining_bits)
    lower, upper = np.split(
        _decode_sort_keys(prefixes).reshape(num_features, -1), 2, axis=1
    )
    return lower + (upper - lower) * (fractional_ranks - np.floor(fractional_ranks))


def _radix_select_pass(
    df: DataFrame, prefixes: np.ndarray, ranks: np.ndarray, remaining_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = (
                _sort_keys(to_matrix(batch["features"], np.float32)).ravel()
                >> remaining_bits
            )
            bins, counts = np.unique(bins, return_counts=True)
            matches_prefix = np.isin(bins >> _HALF_BITS, prefixes)
            yield pa.record_batch(
                {"cell": bins[matches_prefix], "_rows": counts[matches_prefix]}
            )

    histogram_df = (
        df.select("features")
        .mapInArrow(compute_histograms, "cell bigint, _rows bigint")
        .groupBy("cell")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("prefix", shiftright("cell", _HALF_BITS))
    )
    search_rows = zip(range(len(ranks)), prefixes.tolist(), ranks.tolist(), strict=True)
    searches_df = create_local_dataframe(
        df.sparkSession, search_rows, "search int, prefix bigint, rank bigint"
    )
    matched_df = (
        with_row_offsets(histogram_df, ["prefix"], "cell")
        .join(broadcast(searches_df), "prefix")
        .withColumn("rank", col("rank") - col("_before"))
        .filter(col("rank").between(0, col("_rows") - 1))
        .select("search", "cell", "rank")
    )
    _, bins, ranks = np.array(
        sorted(collect_bounded(matched_df, len(ranks), "quantile cells"))
    ).T
    return bins, ranks


def _sort_keys(values: np.ndarray) -> np.ndarray:
    """Encode (column, value) as a sortable integer: the column position followed by order-preserving float bits."""
    bits = values.view(np.uint32)
    sortable_bits = np.where(bits & _SIGN_BIT, ~bits, bits | _SIGN_BIT)
    return np.arange(values.shape[1]) << 32 | sortable_bits


def _decode_sort_keys(sort_keys: np.ndarray) -> np.ndarray:
    sortable_bits = sort_keys.astype(np.uint32)
    return (
        np.where(sortable_bits & _SIGN_BIT, sortable_bits ^ _SIGN_BIT, ~sortable_bits)
        .view(np.float32)
        .astype(float)
    )
