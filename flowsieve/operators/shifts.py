"""Identify the features an evasion attack perturbed most and map them to counter-measures."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    count,
    count_if,
    inline_outer,
    max_by,
    struct,
    transform,
    when,
)

from flowsieve.functions.arrays import array_literal
from flowsieve.functions.matrices import to_list_array, to_matrix
from flowsieve.operators.joins import compute_salt, salted_join

MAX_REPORTED_SHIFTS = 5
MAX_REPORTED_COUNTER_MEASURES = 4

# Maps each counter-measure to the feature name keywords that trigger it. The first match takes precedence.
COUNTER_MEASURES = {
    "rate_limit": ("port",),
    "inspect_payload": ("length", "size"),
    "firewall_flags": ("flag",),
    "timeout": ("duration", "time"),
}
DEFAULT_COUNTER_MEASURE = "update_signature"


def counter_measure(header: str) -> str:
    """Return the recommended counter-measure for a shift in the feature named ``header``."""
    name = header.lower()
    matches = (
        measure
        for measure, keywords in COUNTER_MEASURES.items()
        if any(keyword in name for keyword in keywords)
    )
    return next(matches, DEFAULT_COUNTER_MEASURE)


def pair_with_originals(samples_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Join each sample's features (``morphed``) to its source row's features (``original``) on ``row_id``."""
    morphed_df = samples_df.filter(col("row_id").isNotNull()).withColumnRenamed(
        "features", "morphed"
    )
    originals_df = source_df.select("row_id", col("features").alias("original"))
    return salted_join(morphed_df, originals_df, ["row_id"], compute_salt("sample_id"))


def with_largest_shifts(pairs_df: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Add ``shifts``: the features in which ``morphed`` differs most from ``original``, largest first.

    Features are ranked within each row. Ties are broken in favour of the later feature.
    """
    feature_names = array_literal(headers, "string")
    measures = array_literal([counter_measure(header) for header in headers], "string")

    def build_shift_struct(position: Column, index: Column) -> Column:
        original = col("original")[position]
        morphed = col("morphed")[position]
        return struct(
            (index + 1).alias("shift_rank"),
            feature_names[position].alias("feature"),
            original.alias("original"),
            morphed.alias("morphed"),
            when(morphed > original, "increased").otherwise("decreased").alias("shift"),
            when(index < MAX_REPORTED_COUNTER_MEASURES, measures[position]).alias(
                "counter_measure"
            ),
        )

    positions = arrow_udf(_argsort_top_shifts, "array<int>")("original", "morphed")
    return pairs_df.withColumn("shifts", positions).withColumn(
        "shifts", transform("shifts", build_shift_struct)
    )


def _argsort_top_shifts(original: pa.Array, morphed: pa.Array) -> pa.Array:
    """Return the positions of the largest absolute shifts in each row.

    Spark has no argsort, and sorting an array of (difference, position) structs is several times slower.
    """
    sorted_positions = np.argsort(
        np.abs(to_matrix(morphed) - to_matrix(original)), kind="stable"
    )
    return to_list_array(
        np.flip(sorted_positions, axis=1)[:, :MAX_REPORTED_SHIFTS].astype(np.int32)
    )


def aggregate_counter_measures(
    shifts_df: DataFrame, headers: Sequence[str]
) -> DataFrame:
    """Return the recommendation count, sample count and most frequent feature per class and counter-measure."""
    measures = col("shifts.counter_measure")
    recommendations_df = shifts_df.select(
        "label_id", measures.alias("called"), inline_outer("shifts")
    ).dropna(subset="counter_measure")
    # Count only a measure's first occurrence in each sample to avoid a distinct count over all samples.
    is_first_occurrence = array_position("called", col("counter_measure")) == col(
        "shift_rank"
    )
    feature_counts_df = recommendations_df.groupBy(
        "label_id", "counter_measure", "feature"
    ).agg(count("*").alias("mentions"), count_if(is_first_occurrence).alias("samples"))
    tie_breaker = -array_position(array_literal(headers, "string"), col("feature"))
    return feature_counts_df.groupBy("label_id", "counter_measure").agg(
        F.sum("mentions").alias("mentions"),
        F.sum("samples").alias("samples"),
        max_by("feature", struct("mentions", tie_breaker)).alias("top_feature"),
    )
