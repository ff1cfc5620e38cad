"""Jobs that train individual detectors on the prepared rows and evaluate them on the held-out splits."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from flowsieve.frames import run_concurrently, create_local_dataframe
from flowsieve.functions.numeric import null_to_zero
from flowsieve.functions.verdicts import predicted_label, sigmoid
from flowsieve.models.detector_training import Training, train_heads
from flowsieve.models.detectors import with_logits
from flowsieve.models.examples import real_examples
from flowsieve.models.heads import Head
from flowsieve.models.regression import (
    fit_row_detector,
    fit_type_classifier,
    predict_types,
)
from flowsieve.models.saved import (
    load_head,
    load_label_names,
    save_detectors,
    save_head,
)
from flowsieve.operators.balancing import oversample
from flowsieve.operators.census import Census, feature_count
from flowsieve.operators.evaluation import COUNTS, evaluate
from flowsieve.operators.labels import Classes, collect_class_counts, decode
from flowsieve.operators.ordering import number_by_id
from flowsieve.operators.sampling import build_undersampler
from flowsieve.operators.windows import ends_window
from flowsieve.schema import BASELINE, HEADS, SEQUENCE, TABULAR, TEST, TRAIN, VALIDATION
from flowsieve.settings import (
    BALANCE_STRATEGIES,
    NETWORK,
    OVERSAMPLE,
    SEED,
    UNDERSAMPLE,
    TrainOptions,
)
from flowsieve.sinks.outputs import publish
from flowsieve.sources.tables import read_splits
from flowsieve.storage import materialize


def train_row_detector(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a class-weighted logistic regression detector on the train split, save it, and score the held-out rows."""
    train_df = read_splits(spark, data_dir, TRAIN)
    train_counts = Census.of(train_df).rows[TRAIN]
    model = _save_and_reload(
        spark,
        output_dir,
        fit_row_detector(train_df, train_counts),
        train_counts.attack_weight,
    )
    return _score_rows(
        read_splits(spark, data_dir, VALIDATION, TEST), model.logit("features")
    )


def train_window_detector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: TrainOptions = TrainOptions(),
) -> DataFrame:
    """Fit a class-weighted detector on the training windows, save it, and score the held-out windows."""
    result = _train_by_epochs(read_splits(spark, data_dir, TRAIN), options, [SEQUENCE])
    model = _save_and_reload(
        spark, output_dir, result.heads[SEQUENCE], result.attack_weight
    )
    holdout_df = number_by_id(
        read_splits(spark, data_dir, VALIDATION, TEST), ["split_name"], "row_id"
    )
    windows = with_logits(holdout_df, ["split_name"], {"logit": model}).filter(
        ends_window(options.window)
    )
    return _score_rows(windows, col("logit")).withColumnRenamed("row_id", "last_row_id")


def train_network_detector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: TrainOptions = TrainOptions(),
) -> DataFrame:
    """Fit the three-layer neural network row detector and score the held-out rows.

    The model is saved to the ``network_units`` table for use by ``score_with_network``.
    """
    result = _train_by_epochs(
        read_splits(spark, data_dir, TRAIN),
        replace(options, detector=NETWORK),
        [TABULAR],
    )
    model = _save_and_reload(
        spark, output_dir, result.heads[TABULAR], result.attack_weight
    )
    return _score_rows(
        read_splits(spark, data_dir, VALIDATION, TEST), model.logit("features")
    )


def detector_loss_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: TrainOptions = TrainOptions(),
) -> DataFrame:
    """Train the row and window detectors, and return their training and validation loss per epoch.

    Writes the history as CSV and saves the final models as the baseline stage.
    """
    result = _train_by_epochs(read_splits(spark, data_dir, TRAIN, VALIDATION), options)
    history = result.history(spark)
    with publish(spark, output_dir) as output:
        output.report(history, "training_history.csv", ["epoch"])
        save_detectors(output, {BASELINE: result.detector})
    return history


def train_attack_type_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a multiclass attack type classifier and apply it to the held-out rows.

    Uses balanced class weights so that rare classes are not ignored. Saves the Spark ML model as
    ``type_classifier``, and its class IDs and names as ``label_names``.
    """
    train_df = read_splits(spark, data_dir, TRAIN)
    label_names = load_label_names(spark, data_dir)
    class_counts = collect_class_counts(train_df, "label_id")
    model = fit_type_classifier(train_df, class_counts)
    with publish(spark, output_dir) as output:
        classes = create_local_dataframe(
            spark, enumerate(class_counts), "class_index int, label_id bigint"
        )
        output.state(decode(classes, label_names), "label_names")
        model.save(output.claim("type_classifier"))
    predictions = predict_types(
        model, list(class_counts), read_splits(spark, data_dir, VALIDATION, TEST)
    )
    return decode(predictions, label_names, prefix="predicted_").select(
        "row_id",
        "split_name",
        "label_id",
        "predicted_label_id",
        "predicted_label",
        "confidence",
    )


def compare_balance_strategies(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Compare test metrics of row detectors fitted on unbalanced, undersampled and oversampled training data."""
    train_df = read_splits(spark, data_dir, TRAIN)

    def fit(strategy: str) -> tuple[tuple[str, int, int], Head]:
        df = train_df
        if strategy == UNDERSAMPLE:
            df = materialize(
                build_undersampler(
                    train_df, ["row_id"], Classes.of(train_df, "label_id"), seed
                ).winners(train_df)
            )
        elif strategy == OVERSAMPLE:
            df = materialize(oversample(train_df, seed))
        train_counts = Census.of(df).rows[TRAIN]
        return (strategy, train_counts.total, train_counts.attacks), fit_row_detector(
            df, train_counts
        )

    train_sizes, models = zip(
        *run_concurrently(spark, *[partial(fit, name) for name in BALANCE_STRATEGIES]),
        strict=True,
    )
    scores = [
        model.probability("features").alias(name)
        for name, model in zip(BALANCE_STRATEGIES, models, strict=True)
    ]
    scored_df = read_splits(spark, data_dir, TEST).select("label_binary", *scores)
    metrics = evaluate(
        scored_df.unpivot("label_binary", None, "strategy", "attack_probability"),
        ["strategy"],
    )
    strategies = create_local_dataframe(
        spark, train_sizes, "strategy string, train_rows bigint, train_attacks bigint"
    )
    return strategies.join(
        metrics.withColumn("test_rows", sum(map(col, COUNTS))), "strategy", "left"
    ).select(
        *strategies.columns,
        *[
            null_to_zero(name).alias(name)
            for name in ("test_rows", "tp", "fp", "recall", "false_positive_rate")
        ],
        "roc_auc",
    )


def _train_by_epochs(
    df: DataFrame, options: TrainOptions, heads: Sequence[str] = HEADS
) -> Training:
    examples = real_examples(number_by_id(df, ["split_name"], "row_id"), options.window)
    return train_heads(
        examples, Census.of(df).rows[TRAIN], feature_count(df), options, heads
    )


def _save_and_reload(
    spark: SparkSession, output_dir: str | None, model: Head, attack_weight: float
) -> Head:
    """Save and reload the model, so that scoring also verifies that the saved artifact is complete."""
    with publish(spark, output_dir) as output:
        save_head(output, model, attack_weight)
    return load_head(spark, output.path)


def _score_rows(df: DataFrame, logit: Column) -> DataFrame:
    scored_df = df.select(
        "row_id",
        "split_name",
        "label_binary",
        sigmoid(logit).alias("attack_probability"),
    )
    return scored_df.withColumn(
        "predicted_binary_label", predicted_label(col("attack_probability"))
    )
