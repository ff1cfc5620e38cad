"""Sampling, shuffling and class balancing. Results are deterministic for a given seed, regardless of input layout."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flowsieve.operators.balancing import oversample, rebalance_binary
from flowsieve.operators.census import Census
from flowsieve.operators.cleaning import complete_flows, drop_incomplete, pack_features
from flowsieve.operators.labels import Classes
from flowsieve.operators.neighbours import nearest_neighbours
from flowsieve.operators.ordering import number_at_random, number_by_id, shuffle_rows
from flowsieve.operators.pivots import exact_search
from flowsieve.operators.sampling import (
    sample_and_count,
    sample_labels,
    build_undersampler,
)
from flowsieve.schema import SPLITS, TRAIN
from flowsieve.settings import PLOT_SAMPLE_ROWS, SEED, TrainOptions
from flowsieve.sinks.outputs import publish_table
from flowsieve.sources.tables import read_splits, read_table
from flowsieve.storage import materialize


def sample_flows(
    spark: SparkSession, data_dir: str, size: int = PLOT_SAMPLE_ROWS, seed: int = SEED
) -> DataFrame:
    """Randomly sample exactly ``size`` complete flows for plots and quick statistics.

    ``population`` is the number of complete flows before sampling.
    """
    flows = drop_incomplete(pack_features(read_table(spark, data_dir, "flows")))
    sample, population_size = sample_and_count(flows, ["flow_id"], size, seed)
    return number_at_random(materialize(sample), [], ["flow_id"], seed).selectExpr(
        "int(row_no + 1) AS sample_no",
        "flow_id",
        "label",
        "features",
        f"bigint({population_size}) AS population",
    )


def shuffle_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Assign row numbers to flows in random order. Writes ``shuffled_flows`` in that order."""
    shuffled = shuffle_rows(read_table(spark, data_dir, "flows"), ["flow_id"], seed)
    return publish_table(shuffled, output_dir, "shuffled_flows").select(
        "flow_id", "row_no", "label"
    )


def undersample_classes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Randomly undersample each class's complete flows to the minority class size, then shuffle them.

    Single-class input needs no balancing and keeps its order. Writes ``balanced_flows``.
    """
    flows = complete_flows(read_table(spark, data_dir, "flows"))
    flow_labels = materialize(flows.select("flow_id", "label"))
    classes = Classes.of(flow_labels)
    sample = materialize(
        build_undersampler(flow_labels, ["flow_id"], classes, seed).winners(flows)
    )
    numbered = (
        shuffle_rows(sample, ["flow_id"], seed)
        if classes.count > 1
        else number_by_id(sample, [], "flow_id")
    )
    class_rows = lit(classes.smallest).cast("bigint").alias("class_rows")
    return publish_table(numbered, output_dir, "balanced_flows").select(
        "row_no", "flow_id", "label", class_rows
    )


def attack_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest same-class neighbours of each attack in the train split, using exact search."""
    attacks = read_splits(spark, data_dir, TRAIN).filter(col("label_binary") == 1)
    return nearest_neighbours(attacks, "label_id", exact_search)


def oversample_classes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Oversample each training class to the majority class size by interpolating between neighbours (SMOTE).

    Returns the synthetic rows, each with its base row, neighbour and interpolation factor ``gap``.
    Writes both synthetic and real rows to ``balanced_train``.
    """
    train = read_splits(spark, data_dir, TRAIN)
    balanced = publish_table(oversample(train, seed), output_dir, "balanced_train")
    base_row_id = col("row_id").alias("base_row_id")
    return balanced.filter(col("sample_no") > 0).select(
        "label_id",
        "sample_no",
        "label_binary",
        base_row_id,
        "neighbour_row_id",
        "gap",
        "features",
    )


def rebalance_binary_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Oversample training attacks to half the benign count, then undersample benign rows to a class ratio of 0.8.

    ``item_no`` is the row number within each ``origin``. Writes ``balanced_train``; other splits are not read.
    """
    balanced = rebalance_binary(read_splits(spark, data_dir, TRAIN), seed)
    published = publish_table(balanced, output_dir, "balanced_train", ["origin"])
    is_synthetic = col("origin") == "synthetic"
    real = number_by_id(
        published.filter(~is_synthetic), ["origin"], "row_id"
    ).withColumn("sample_no", col("row_no") + 1)
    return (
        published.filter(is_synthetic)
        .unionByName(real.drop("row_no"))
        .select(
            "origin",
            col("sample_no").alias("item_no"),
            "label_binary",
            "row_id",
            "neighbour_row_id",
            "gap",
            "features",
        )
    )


def resample_attack_labels(
    spark: SparkSession, data_dir: str, options: TrainOptions = TrainOptions()
) -> DataFrame:
    """Sample, with replacement, the target attack classes for each split's synthetic samples.

    Uses the split's own class distribution, falling back to the train distribution if it has no attacks.
    """
    split_stats = Census.of(read_table(spark, data_dir, "training_rows"))

    def sample_split_labels(split: str) -> DataFrame:
        distribution = (
            split_stats.rows[split].attack_classes
            or split_stats.rows[TRAIN].attack_classes
        )
        count = split_stats.rows[split].synthetic_rows(
            options.synthetic_ratio if split == TRAIN else 1.0
        )
        return sample_labels(spark, distribution, count, options.seed, split).select(
            lit(split).alias("split_name"), "*"
        )

    return reduce(DataFrame.unionByName, map(sample_split_labels, SPLITS))
