"""Write evaluation metrics and reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, format_string, get

from flowsieve.operators.evaluation import build_classification_report, confusion_rows
from flowsieve.schema import METRICS
from flowsieve.sinks.outputs import Output
from flowsieve.sources.run_files import SUMMARY_FILE


def write_evaluation(
    output: Output, evaluation_df: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Write results keyed by stage, evaluation set and any run keys in ``per``, and return the metrics table.

    The metrics, classification report and confusion matrix each get one file per ``result=STAGE_SET`` partition,
    nested under the run's partition when ``per`` is set.
    """
    metrics_df = output.table(evaluation_df, "metrics")
    results_df = metrics_df.withColumns(
        {"result": concat_ws("_", "stage", "eval_set"), "split": col("eval_set")}
    )
    keys = [*per, "result"]
    output.report(
        results_df.select(*keys, "split", "stage", *METRICS), "metrics.json", per=keys
    )

    reports_df = build_classification_report(results_df, keys).select(
        *keys,
        _class_report_entry("0"),
        _class_report_entry("1"),
        "accuracy",
        _class_report_entry("macro avg"),
        _class_report_entry("weighted avg")
    )
    output.report(
        reports_df, "classification_report.json", per=keys, ignoreNullFields="true"
    )
    # The confusion matrix's row label column has an empty header.
    confusion_df = confusion_rows(results_df, keys).select(
        *keys, format_string("actual_%d", "actual").alias(""), "pred_0", "pred_1"
    )
    output.report(confusion_df, "confusion_matrix.csv", ["``"], keys, emptyValue="")

    for file_name in (SUMMARY_FILE, "final_report.csv"):
        output.report(
            results_df.select(*per, "split", "stage", *METRICS),
            file_name,
            ["stage", "split"],
            per,
        )
    return metrics_df


def _class_report_entry(name: str) -> Column:
    matched_entry = get(F.filter("entries", lambda entry: entry["entry"] == name), 0)
    return (
        matched_entry.withField("`f1-score`", matched_entry["f1"])
        .dropFields("entry", "f1")
        .alias(name)
    )
