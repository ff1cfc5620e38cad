"""Filter out incomplete flows, deduplicate the rest, and report data quality metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnan,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from flowsieve.functions.arrays import (
    all_finite,
    with_pushdown_barrier,
    to_float32,
    quoted,
)
from flowsieve.functions.numeric import null_to_zero
from flowsieve.operators.labels import clean_label
from flowsieve.schema import FEATURE_COLUMNS

_SKETCH_BITS = 14


def pack_features(
    flows_df: DataFrame, feature_cols: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Replace the feature columns with a single ``features`` array of doubles."""
    features_sql = ", ".join(f"double({quoted(column)})" for column in feature_cols)
    other_cols = [
        quoted(column) for column in flows_df.columns if column not in feature_cols
    ]
    return flows_df.select(
        *other_cols,
        with_pushdown_barrier(expr(f"array({features_sql})")).alias("features"),
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep the rows whose ``features`` are all finite."""
    return df.filter(all_finite("features"))


def labelled_flows(flows_df: DataFrame) -> DataFrame:
    """Pack the features into an array and clean the labels, keeping all flows."""
    return pack_features(flows_df).withColumn("label", clean_label())


def complete_flows(flows_df: DataFrame) -> DataFrame:
    """Pack features, clean labels and keep flows whose features are all finite. Does not deduplicate."""
    return drop_incomplete(labelled_flows(flows_df))


def deduplicate_by_content(df: DataFrame, *key_cols: str) -> DataFrame:
    """Deduplicate on label and features, returning (key columns, label, features) for the row with the lowest key.

    Partial aggregation merges duplicates before the shuffle, so a very frequent flow does not cause skew.
    """
    if len(key_cols) == 1:
        return (
            df.groupBy("label", "features")
            .agg(F.min(*key_cols).alias(*key_cols))
            .select(*key_cols, "label", "features")
        )
    # min() on a struct uses sort-based aggregation; a leading hash avoids most full-row comparisons.
    grouped = df.groupBy(xxhash64("features"), "label", "features")
    return grouped.agg(F.min(struct(*key_cols)).alias("first")).select(
        "first.*", "label", "features"
    )


def clean_rows(df: DataFrame, *key_cols: str) -> DataFrame:
    """Drop incomplete rows, deduplicate at full precision, then downcast the features to float32."""
    return deduplicate_by_content(drop_incomplete(df), *key_cols).withColumn(
        "features", to_float32("features")
    )


def fingerprint() -> Column:
    """Return a 128-bit hash of label and features, for use when the history is too large to compare in full."""
    hashes = [
        xxhash64(lit(part), "label", "features").alias(part) for part in ("high", "low")
    ]
    return struct(*hashes)


def count_duplicates(df: DataFrame) -> int:
    """Count rows with duplicate features and label, excluding each first occurrence."""
    counts_df = df.groupBy("label", "features").count()
    return counts_df.agg(null_to_zero(F.sum(col("count") - 1))).first()[0]


def audit_cleaning(df: DataFrame) -> DataFrame:
    """Count, per label, the rows cleaning would drop by reason and the duplicates a float32 downcast would create."""
    has_missing = exists("features", lambda value: value.isNull() | isnan(value))
    drop_reason = (
        when(all_finite("features"), "none")
        .when(has_missing, "missing")
        .otherwise("infinite")
    )
    is_complete = col("fault") == "none"
    counts_df = (
        df.withColumn("fault", drop_reason)
        .groupBy("label", "fault", when(is_complete, col("features")).alias("features"))
        .agg(count("*").alias("copies"))
    )
    downcast_df = counts_df.groupBy(
        "label", "fault", to_float32("features").alias("narrowed")
    ).agg(
        F.sum("copies").alias("flows"),
        count("*").alias("contents"),
        F.max("copies").alias("largest"),
    )

    def sum_if(value: Column, condition: Column) -> Column:
        return null_to_zero(F.sum(when(condition, value)))

    flow_count = col("flows")
    distinct_count = col("contents")
    return downcast_df.groupBy("label").agg(
        F.sum(flow_count).alias("raw_rows"),
        sum_if(flow_count, col("fault") == "missing").alias("missing_rows"),
        sum_if(flow_count, col("fault") == "infinite").alias("infinite_rows"),
        sum_if(flow_count - distinct_count, is_complete).alias("duplicate_rows"),
        sum_if(distinct_count, is_complete).alias("clean_rows"),
        sum_if(distinct_count - 1, is_complete).alias("narrowed_duplicates"),
        null_to_zero(F.max(when(is_complete, col("largest")))).alias("largest_group"),
    )


def estimate_duplicates(df: DataFrame) -> DataFrame:
    """Return each label's row count and HyperLogLog estimate of distinct feature vectors (error about 0.8%)."""
    sketch = hll_sketch_agg(xxhash64("features"), _SKETCH_BITS)
    counts_df = df.groupBy("label").agg(
        count("*").alias("flow_count"), sketch.alias("sketch")
    )
    # An unmerged sketch's estimate depends on input order; a self-union makes it order-independent.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    distinct_count = greatest(lit(1), least("flow_count", estimate))
    return counts_df.select(
        "label",
        "flow_count",
        distinct_count.alias("distinct_estimate"),
        (col("flow_count") - distinct_count).alias("duplicate_estimate"),
    )
