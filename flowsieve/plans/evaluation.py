"""Jobs that evaluate logged predictions from past runs, and saved detectors on new captures.

Logged predictions are deduplicated, and those without a binary ground-truth label or a probability are skipped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, explode, inline_outer, lit

from flowsieve.functions.verdicts import shown, sigmoid
from flowsieve.models.examples import example_logits, real_examples
from flowsieve.models.saved import load_detectors, load_scaler
from flowsieve.operators.cleaning import drop_incomplete
from flowsieve.operators.evaluation import (
    GROUP_KEY,
    build_classification_report,
    confusion_cells,
    confusion_counts,
    estimate_roc_auc,
    evaluate,
    get_valid_predictions,
    compare_stage_predictions,
)
from flowsieve.operators.labels import binary_label
from flowsieve.operators.ordering import number_lines
from flowsieve.schema import MISSING_LABEL
from flowsieve.settings import WindowShape
from flowsieve.sinks.outputs import publish
from flowsieve.sinks.results import write_evaluation
from flowsieve.sources.captures import read_captures
from flowsieve.sources.tables import read_table
from flowsieve.storage import materialize

ALL_FILES = "all"


def evaluate_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute confusion counts, rates and exact ROC AUC per run, stage and evaluation set.

    Writes the metrics, classification reports and confusion matrices, plus a summary and final report per run.
    """
    with publish(spark, output_dir) as output:
        return write_evaluation(
            output,
            evaluate(_read_valid_predictions(spark, data_dir), GROUP_KEY),
            per=["run_id"],
        )


def evaluate_on_captures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate the saved detectors on new labelled captures, per file and overall (under the file path ``all``).

    Rows with a label and finite values for all model features are transformed with the saved scaler, then scored
    individually (``tabular``) and in sliding windows within each file (``sequence``). ROC AUC uses probabilities
    rounded to the display precision of six decimals. Writes the metrics as ``capture_metrics`` and the result
    files for the overall evaluation. Lines with too many cells go to ``quarantine``.
    """
    scaler = load_scaler(spark, model_dir or data_dir)
    detectors = load_detectors(spark, model_dir or data_dir)
    parsed_df, quarantine_df = read_captures(
        read_table(spark, data_dir, "capture_lines"), scaler.headers
    )
    scaled_df = drop_incomplete(
        parsed_df.filter(col("label") != MISSING_LABEL)
    ).withColumns(
        {
            "features": scaler.scale("features"),
            "label_binary": binary_label(col("label")),
        }
    )
    window_shape = WindowShape(
        max(detector.window.length for detector in detectors.values())
    )
    examples_df = real_examples(
        number_lines(materialize(scaled_df)), window_shape, "file_path"
    )
    scores_df = example_logits(examples_df, detectors).select(
        explode(array("series", lit(ALL_FILES))).alias("file_path"),
        "stage",
        "head",
        "label_binary",
        sigmoid(col("logit")).alias("attack_probability"),
    )
    evaluation_df = evaluate(
        scores_df.withColumn("shown", shown("attack_probability")),
        scores_df.columns[:3],
        "shown",
    )
    with publish(spark, output_dir) as output:
        output.export(quarantine_df, "quarantine.parquet")
        metrics_df = output.table(evaluation_df, "capture_metrics")
        output.export(metrics_df, "capture_metrics.csv")
        overall_df = metrics_df.filter(col("file_path") == ALL_FILES).drop("file_path")
        write_evaluation(
            output, overall_df.withColumn("eval_set", concat(lit("captures_"), "head"))
        )
    return metrics_df


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four confusion matrix cells per run, stage and evaluation set, with row-normalized intensities."""
    return confusion_cells(
        confusion_counts(_read_valid_predictions(spark, data_dir), GROUP_KEY), GROUP_KEY
    )


def classification_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1 for each observed class, and their macro and weighted averages."""
    reports_df = build_classification_report(
        confusion_counts(_read_valid_predictions(spark, data_dir), GROUP_KEY), GROUP_KEY
    )
    return reports_df.select(*GROUP_KEY, inline_outer("entries"), "accuracy")


def approx_roc_auc(
    spark: SparkSession, data_dir: str, max_error: float = 0.005
) -> DataFrame:
    """Estimate ROC AUC per run, stage and evaluation set from a histogram, with error bounded by ``max_error``."""
    return estimate_roc_auc(
        _read_valid_predictions(spark, data_dir), GROUP_KEY, max_error
    )


def stage_verdict_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predictions that improved, regressed or were unchanged after retraining, per run and evaluation set."""
    return compare_stage_predictions(read_table(spark, data_dir, "predictions"))


def _read_valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_predictions(read_table(spark, data_dir, "predictions"))
