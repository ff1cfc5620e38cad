"""Jobs that train attacker models and augment the training set with their samples."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from flowsieve.frames import collect_bounded
from flowsieve.functions.arrays import collect_in_order, map_literal
from flowsieve.models.attacker import Attacker
from flowsieve.models.attacker_networks import (
    NetworkAttacker,
    train_attacker,
    load_attacker,
    train_network_attacker,
)
from flowsieve.models.feedback import FeedbackRound, feedback_log, run_feedback_rounds
from flowsieve.models.saved import load_detectors, load_scaler
from flowsieve.operators.census import Census, ExampleCounts
from flowsieve.operators.ordering import number_by_id, number_by_sorting
from flowsieve.schema import BASELINE, TEST, TRAIN, VALIDATION
from flowsieve.settings import MAX_CLASSES, TrainOptions
from flowsieve.sinks.datasets import write_samples
from flowsieve.sinks.outputs import Output, publish, get_latest_published_path
from flowsieve.sources.run_files import ATTACKER_STATE_FILE, FEEDBACK_FILE
from flowsieve.sources.tables import read_splits, read_table
from flowsieve.storage import new_unique_path


def synthesize_attacks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: TrainOptions = TrainOptions(),
) -> DataFrame:
    """Fit an attacker to the training attack classes and generate three synthetic attacks per four real ones.

    Feature values range from -1 to 1. Writes the model as ``attacker`` and the samples as ``synthetic_rows``.
    """
    attacker = train_attacker(read_splits(spark, data_dir, TRAIN), options)
    with publish(spark, output_dir) as output:
        _write_attacker(output, attacker, options)
        return output.table(
            _generate_training_samples(spark, attacker, options), "synthetic_rows"
        )


def train_attacker_networks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: TrainOptions = TrainOptions(),
) -> DataFrame:
    """Train a class-conditional GAN on the attacks in the training split.

    Returns one row per epoch with the generator and discriminator losses, the samples' distance from their class
    centroids, and the fraction classified as real. Writes the checkpoint, a human-readable state file, the
    training history and generated samples.
    """
    attacker, history_df = train_network_attacker(
        read_splits(spark, data_dir, TRAIN), options
    )
    with publish(spark, output_dir) as output:
        _write_attacker(output, attacker, options)
        output.report(history_df, "attacker_history.csv", ["epoch"])
        output.export(
            _generate_training_samples(spark, attacker, options),
            "synthetic_rows.parquet",
        )
    return history_df


def sample_saved_attacker(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    count: int | None = None,
    classes: tuple[int, ...] = (),
    options: TrainOptions = TrainOptions(),
) -> DataFrame:
    """Generate new adversarial validation and test sets from a saved attacker without retraining it.

    ``checkpoint_dir`` is the output directory of any job that saves an attacker. It is not modified unless it has
    no published version, in which case ``train_attacker_networks`` writes one first. Each split gets ``count``
    samples (default: one per real attack) for the label ids in ``classes`` (default: all), following the split's
    class distribution. Writes ``adversarial_samples``, with a CSV export per split.
    """
    checkpoint_dir = checkpoint_dir or new_unique_path(spark, "attacker")
    if not get_latest_published_path(spark, checkpoint_dir):
        train_attacker_networks(spark, data_dir, checkpoint_dir, options)
    attacker = load_attacker(spark, checkpoint_dir)
    selected_ids = {int(label_id) for label_id in classes}
    if unknown_ids := selected_ids - set(attacker.class_rows):
        raise ValueError(
            f"The attacker has not learned the classes {sorted(unknown_ids)}."
        )
    split_counts = Census.of(read_table(spark, data_dir, "training_rows"))

    def generate_samples(split: str) -> DataFrame:
        distributions = (
            split_counts.rows[split].attack_classes,
            split_counts.rows[TRAIN].attack_classes,
            attacker.class_rows,
        )
        candidates = (
            {
                label_id: n
                for label_id, n in counts.items()
                if label_id in selected_ids or not selected_ids
            }
            for counts in distributions
        )
        num_samples = (
            split_counts.rows[split].synthetic_rows() if count is None else count
        )
        samples_df = attacker.sample(
            spark,
            num_samples,
            options.seed,
            f"fresh {split}",
            next(filter(None, candidates)),
        )
        return samples_df.select(lit(split).alias("split_name"), "*")

    headers = load_scaler(spark, data_dir).headers
    with publish(spark, output_dir) as output:
        adversarial_df = output.table(
            generate_samples(VALIDATION).union(generate_samples(TEST)),
            "adversarial_samples",
        )
        write_samples(
            output,
            adversarial_df.drop("sample_no"),
            "adversarial_samples",
            headers,
            ["split_name"],
        )
    return adversarial_df


def _write_attacker(
    output: Output,
    attacker: Attacker,
    options: TrainOptions,
    rounds: Sequence[FeedbackRound] = (),
) -> None:
    """Write the attacker's model tables and a human-readable state file."""
    for name, table_df in attacker.to_frames(output.spark).items():
        output.state(table_df, name)
    state = {"stealth_weight": attacker.stealth_weight}
    if isinstance(attacker, NetworkAttacker):
        state |= {
            "noise_size": attacker.noise_size,
            "epochs": options.attacker_epochs,
            "batch_size": options.batch_size,
            "learning_rate": options.attacker_learning_rate,
        }
    history_col = collect_in_order(struct("*"), "round_id").alias("feedback_history")
    state_cols = [lit(value).alias(name) for name, value in state.items()]
    output.export(
        feedback_log(output.spark, rounds).coalesce(1).agg(*state_cols, history_col),
        ATTACKER_STATE_FILE,
    )


def _generate_training_samples(
    spark: SparkSession, attacker: Attacker, options: TrainOptions
) -> DataFrame:
    num_samples = ExampleCounts(0, attacker.class_rows).synthetic_rows(
        options.synthetic_ratio
    )
    return attacker.sample(spark, num_samples, options.seed, TRAIN)


def attacker_feedback_rounds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    options: TrainOptions = TrainOptions(),
) -> DataFrame:
    """Adapt an attacker to the saved baseline detector and return the samples from every feedback round.

    A higher detection rate raises the attacker's stealth weight for the next round.
    Writes the samples as ``synthetic_attacks``, the feedback log and the final ``attacker``.
    """
    splits_df = read_table(spark, data_dir, "training_rows")
    baseline = load_detectors(spark, model_dir or data_dir, BASELINE)[BASELINE]
    train_df = splits_df.filter(col("split_name") == TRAIN)
    rounds = run_feedback_rounds(
        spark,
        train_attacker(train_df, options),
        baseline.row,
        Census.of(splits_df),
        options,
    )
    with publish(spark, output_dir) as output:
        return write_feedback(output, rounds, train_df, options).drop(
            "label_binary", "sample_id", "row_id"
        )


def write_feedback(
    output: Output,
    rounds: list[FeedbackRound],
    train_df: DataFrame,
    options: TrainOptions,
) -> DataFrame:
    """Write the feedback log, the final attacker and the samples from all rounds.

    Returns the ``synthetic_attacks`` table, where each sample references the first training row of its class
    for comparison.
    """
    output.report(feedback_log(output.spark, rounds), FEEDBACK_FILE, ["round_id"])
    _write_attacker(output, rounds[-1].attacker, options, rounds)
    first_row_ids = dict(
        collect_bounded(
            train_df.groupBy("label_id").agg(F.min("row_id")), MAX_CLASSES, "classes"
        )
    )
    sample_dfs = [
        feedback_round.samples.withColumns(
            {
                "detection_rate": lit(feedback_round.detection_rate),
                "stealth_weight": lit(feedback_round.attacker.stealth_weight),
                "sample_id": (col("sample_no") - 1) * len(rounds)
                + feedback_round.round_id,
                "row_id": map_literal(first_row_ids, "bigint", "bigint")[
                    col("label_id")
                ],
            }
        )
        for feedback_round in rounds
    ]
    return output.table(
        reduce(DataFrame.unionByName, sample_dfs), "synthetic_attacks", ["round_id"]
    )


def augment_training_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: TrainOptions = TrainOptions(),
) -> DataFrame:
    """Append stored synthetic attacks to the training split, three for every four real attacks.

    Samples from the latest feedback rounds are selected first, as they are the hardest to detect. Writes
    ``augmented_train``, and the selected attacks separately as ``synthetic_rows``.
    """
    train_df = read_splits(spark, data_dir, TRAIN)
    train_counts = Census.of(train_df).rows[TRAIN]
    real_df = number_by_id(train_df, [], "row_id").withColumns(
        {"origin": lit("real"), "source_id": col("row_id")}
    )
    synthetic_df = (
        number_by_sorting(
            read_table(spark, data_dir, "synthetic_attacks"),
            desc("round_id"),
            "sample_id",
        )
        .filter(col("row_no") < train_counts.synthetic_rows(options.synthetic_ratio))
        .withColumn("row_no", col("row_no") + train_counts.total)
        .withColumns(
            {
                "origin": lit("synthetic"),
                "source_id": col("sample_id"),
                "label_binary": lit(1),
            }
        )
    )
    columns = ["origin", "source_id", "row_no", "label_id", "label_binary", "features"]
    with publish(spark, output_dir) as output:
        selected_df = output.table(synthetic_df.select(columns), "synthetic_rows")
        return output.table(
            real_df.select(columns).union(selected_df), "augmented_train"
        )
