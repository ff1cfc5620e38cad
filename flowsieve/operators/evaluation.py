"""Confusion matrices, classification metrics and reports, and ROC AUC for groups of predictions.

Prediction DataFrames contain the grouping columns, ``label_binary`` and ``attack_probability``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    log,
    log1p,
    posexplode,
    signum,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from flowsieve.functions.numeric import safe_divide
from flowsieve.functions.verdicts import predicted_label
from flowsieve.schema import BASELINE, METRICS, ROBUST
from flowsieve.storage import materialize

COUNTS = ("tn", "fp", "fn", "tp")
GROUP_KEY = ("run_id", "stage", "eval_set")
EXAMPLE_KEY = (*GROUP_KEY, "example_id")

_EXACT_BINS_PER_LOGIT = 4096
_APPROX_BINS_PER_LOGIT = 64
_LOGIT_BOUND = 1000.0


def is_valid_prediction() -> Column:
    """Check that a prediction has a binary ground-truth label and a probability in [0, 1]."""
    return col("label_binary").isin(0, 1) & col("attack_probability").between(0.0, 1.0)


def get_valid_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return the valid rows of a prediction log with duplicates removed."""
    return (
        predictions_df.filter(is_valid_prediction())
        .select(*EXAMPLE_KEY, "label_binary", "attack_probability")
        .distinct()
    )


def confusion_count_aggregates() -> list[Column]:
    """Return aggregate expressions for tn, fp, fn and tp, with attack as the positive class."""
    cell_index = 2 * col("label_binary") + predicted_label(col("attack_probability"))
    return [
        count_if(cell_index == index).alias(name) for index, name in enumerate(COUNTS)
    ]


def confusion_counts(predictions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the four confusion matrix counts for each group."""
    return predictions_df.groupBy(*group_cols).agg(*confusion_count_aggregates())


def with_rates(counts_df: DataFrame) -> DataFrame:
    """Add the metrics derived from the confusion counts. A metric is 0 when its denominator is 0."""
    tn, fp, fn, tp = map(col, COUNTS)
    return counts_df.withColumns(
        {
            "accuracy": safe_divide(tp + tn, tn + fp + fn + tp),
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
            "false_positive_rate": safe_divide(fp, fp + tn),
            "false_negative_rate": safe_divide(fn, fn + tp),
        }
    )


def evaluate(
    predictions_df: DataFrame,
    group_cols: Sequence[str],
    score_col: str = "attack_probability",
) -> DataFrame:
    """Compute the confusion counts and all seven metrics for each group, including exact ROC AUC.

    AUC is the fraction of concordant (attack, benign) pairs, where the attack scores higher; ties count as half.
    Pairs are counted per score, then within narrow bins, then across bins, so no task sorts an entire group.
    """
    counts_df = _with_tie_credit(
        confusion_counts(predictions_df, [*group_cols, score_col])
    )
    counts_df = counts_df.withColumn(
        "band", _score_bin(col(score_col), _EXACT_BINS_PER_LOGIT)
    )
    counts_df = _count_concordant_pairs(
        _count_concordant_pairs(counts_df, [*group_cols, "band"], score_col),
        group_cols,
        "band",
    )
    metrics_df = with_rates(counts_df).withColumn(
        "roc_auc", try_divide("wins", _pair_count())
    )
    return metrics_df.select(*group_cols, *COUNTS, *METRICS)


def estimate_roc_auc(
    predictions_df: DataFrame, group_cols: Sequence[str], max_error: float
) -> DataFrame:
    """Return (attacks, benign, roc_auc) per group, with the AUC error guaranteed not to exceed ``max_error``.

    Scores are aggregated into a histogram before the shuffle, and pairs within a bin count as ties.
    Those pairs bound the error. Groups whose bound exceeds ``max_error`` fall back to exact evaluation.
    """
    score = col("attack_probability")
    bins_df = _with_tie_credit(
        predictions_df.groupBy(
            *group_cols, _score_bin(score, _APPROX_BINS_PER_LOGIT).alias("band")
        ).agg(
            *confusion_count_aggregates(), (F.min(score) < F.max(score)).alias("mixed")
        )
    )
    bins_df = bins_df.withColumn(
        "doubt", when(col("mixed"), col("wins")).otherwise(0.0)
    )
    estimates_df = materialize(
        _count_concordant_pairs(bins_df, group_cols, "band", "doubt").withColumns(
            {
                "roc_auc": try_divide("wins", _pair_count()),
                "proven": col("doubt") <= max_error * _pair_count(),
            }
        )
    )
    output_cols = [
        *group_cols,
        _attack_count().alias("attacks"),
        _benign_count().alias("benign"),
        "roc_auc",
    ]
    accepted_df = estimates_df.filter("proven").select(output_cols)
    fallback_df = estimates_df.filter("NOT proven").select(*group_cols)
    if fallback_df.isEmpty():
        return accepted_df
    return accepted_df.unionByName(
        evaluate(
            predictions_df.join(fallback_df, list(group_cols), "semi"), group_cols
        ).select(output_cols)
    )


def _with_tie_credit(counts_df: DataFrame) -> DataFrame:
    """Initialise ``wins`` to half of each row's (attack, benign) pairs, treating them as ties."""
    return counts_df.withColumn("wins", _pair_count() / 2)


def _count_concordant_pairs(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    *extra_sum_cols: str
) -> DataFrame:
    """Sum each group's counts, adding to ``wins`` the pairs where the attack ranks higher by ``order_col``."""
    benign_below = (
        F.sum(_benign_count()).over(Window.partitionBy(*group_cols).orderBy(order_col))
        - _benign_count()
    )
    concordant_df = counts_df.withColumn(
        "wins", col("wins") + _attack_count().cast("double") * benign_below
    )
    return concordant_df.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in (*COUNTS, "wins", *extra_sum_cols)]
    )


def _score_bin(score: Column, bins_per_logit: int) -> Column:
    """Return an order-preserving bin index. The logit scale spreads out scores near 0 and 1."""
    logit = coalesce(log(score) - log1p(-score), signum(score - 0.5) * _LOGIT_BOUND)
    return floor(logit * bins_per_logit)


def _attack_count() -> Column:
    return col("tp") + col("fn")


def _benign_count() -> Column:
    return col("tn") + col("fp")


def _pair_count() -> Column:
    return _attack_count().cast("double") * _benign_count()


def confusion_rows(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Each group's 2 x 2 matrix as two rows (actual, pred_0, pred_1)."""
    matrix_rows = [
        struct(
            lit(actual).alias("actual"),
            col(negative_col).alias("pred_0"),
            col(positive_col).alias("pred_1"),
        )
        for actual, (negative_col, positive_col) in enumerate(
            [("tn", "fp"), ("fn", "tp")]
        )
    ]
    return counts_df.select(*group_cols, inline(array(*matrix_rows)))


def confusion_cells(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's four confusion matrix cells, with ``intensity`` normalised by the row maximum."""
    cells_df = confusion_rows(counts_df, group_cols).select(
        "*", posexplode(array("pred_0", "pred_1")).alias("predicted", "examples")
    )
    intensity = safe_divide("examples", greatest("pred_0", "pred_1"))
    return cells_df.select(
        *group_cols, "actual", "predicted", "examples", intensity.alias("intensity")
    )


def build_classification_report(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's ``accuracy`` and ``entries``: the observed classes, then macro and weighted averages."""
    tn, fp, fn, tp = map(col, COUNTS)
    total = tn + fp + fn + tp
    metric_names = ("precision", "recall", "f1")

    def build_entry(name: str, values: Sequence[Column], support: Column) -> Column:
        metric_cols = [
            value.alias(metric)
            for value, metric in zip(values, metric_names, strict=True)
        ]
        return struct(lit(name).alias("entry"), *metric_cols, support.alias("support"))

    def build_class_entry(
        name: str, true_pos: Column, false_pos: Column, false_neg: Column
    ) -> Column:
        predicted = true_pos + false_pos
        support = true_pos + false_neg
        values = [
            safe_divide(true_pos, predicted),
            safe_divide(true_pos, support),
            safe_divide(2 * true_pos, predicted + support),
        ]
        return when(predicted + support > 0, build_entry(name, values, support))

    def build_average_entry(name: str, weighted: bool) -> Column:
        def compute_mean(metric: str) -> Column:
            terms = transform(
                "classes",
                lambda entry: entry[metric] * (entry["support"] if weighted else 1),
            )
            metric_sum = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
            return metric_sum / (total if weighted else size("classes"))

        return build_entry(
            name, [compute_mean(metric) for metric in metric_names], total
        )

    class_entries = array_compact(
        array(build_class_entry("0", tn, fn, fp), build_class_entry("1", tp, fp, fn))
    )
    entries = concat(
        "classes",
        array(
            build_average_entry("macro avg", False),
            build_average_entry("weighted avg", True),
        ),
    )
    return counts_df.withColumn("classes", class_entries).select(
        *group_cols,
        entries.alias("entries"),
        safe_divide(tp + tn, total).alias("accuracy")
    )


def compare_stage_predictions(predictions_df: DataFrame) -> DataFrame:
    """Count the robust stage's fixes and regressions per run and evaluation set. Duplicate rows have no effect."""
    is_correct = predicted_label(col("attack_probability")) == col("label_binary")
    examples_df = (
        predictions_df.filter(is_valid_prediction())
        .groupBy("run_id", "eval_set", "example_id")
        .agg(
            *[
                F.max(when(col("stage") == stage, is_correct)).alias(stage)
                for stage in (BASELINE, ROBUST)
            ]
        )
    )
    baseline_correct = col(BASELINE)
    robust_correct = col(ROBUST)
    fix_count = count_if(~baseline_correct & robust_correct)
    regression_count = count_if(baseline_correct & ~robust_correct)
    paired_count = count_if(baseline_correct.isNotNull() & robust_correct.isNotNull())
    return examples_df.groupBy("run_id", "eval_set").agg(
        count_if(baseline_correct & robust_correct).alias("both_right"),
        count_if(~baseline_correct & ~robust_correct).alias("both_wrong"),
        fix_count.alias("repaired"),
        regression_count.alias("broken"),
        count_if(baseline_correct.isNotNull() & robust_correct.isNull()).alias(
            "baseline_only"
        ),
        count_if(baseline_correct.isNull() & robust_correct.isNotNull()).alias(
            "robust_only"
        ),
        try_divide(fix_count - regression_count, paired_count).alias("accuracy_gain"),
    )
