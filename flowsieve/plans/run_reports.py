"""Build tables and dashboard metrics from the result files of multiple training runs.

Only the latest version of each file is used, even if it is malformed. CSV columns are resolved by header name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    get,
    inline,
    least,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from flowsieve.functions.arrays import with_pushdown_barrier
from flowsieve.functions.json_text import (
    as_number,
    as_text,
    parse_json_object,
    list_length,
)
from flowsieve.functions.numeric import null_to_zero, percent, safe_divide
from flowsieve.functions.text import to_count, to_decimal
from flowsieve.models.stealth import replay_weights
from flowsieve.schema import (
    BASELINE,
    ERROR_RATES,
    LOSSES,
    METRICS,
    ROBUST,
    SPLITS,
    STAGES,
)
from flowsieve.sinks.outputs import publish, publish_table
from flowsieve.sources.run_files import (
    ATTACKER_STATE_FILE,
    CONFUSION_SUFFIX,
    FEEDBACK_FILE,
    HISTORY_SUFFIX,
    MANIFEST_FILE,
    METRICS_SUFFIX,
    SUMMARY_FILE,
    drop_first,
    parse_csv_records,
    parse_csv_rows,
    pivot_latest_texts,
    get_latest_versions,
    extract_metric_values,
    parse_metrics_json,
    strip_file_suffix,
)
from flowsieve.sources.tables import read_table

_HISTORY_FILES = {stage: stage + HISTORY_SUFFIX for stage in STAGES}
_SUMMARY_COLUMNS = ("stage", "split", *METRICS)
_ATTACKER_SETTINGS = {"noise_size": "int", "epochs": "int", "learning_rate": "double"}


def collect_run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the metrics files of all runs into the ``run_metrics`` table, skipping malformed files."""
    return publish_table(
        parse_metrics_files(read_table(spark, data_dir, "run_files")),
        output_dir,
        "run_metrics",
    )


def parse_metrics_files(run_files: DataFrame) -> DataFrame:
    """Return one row per valid metrics file. Metrics that are not finite numbers become null."""
    files = get_latest_versions(run_files, col("file_name").endswith(METRICS_SUFFIX))
    json_fields = col("members")
    return (
        files.withColumn(
            "members", with_pushdown_barrier(parse_metrics_json(col("file_text")))
        )
        .filter(json_fields.isNotNull())
        .select(
            "run_id",
            col("file_name").alias("source_file"),
            coalesce(as_text(json_fields["stage"]), lit("unknown")).alias("stage"),
            coalesce(as_text(json_fields["split"]), lit("unknown")).alias("eval_set"),
            *extract_metric_values(json_fields),
        )
    )


def collect_metric_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all rows of each run's metrics summary into ``metric_summaries``. Invalid numbers become null."""
    files = _latest(spark, data_dir, col("file_name") == SUMMARY_FILE)
    record = col("line")
    summaries = _parse_csv_rows(files, *_SUMMARY_COLUMNS).select(
        "run_id",
        "line_no",
        nullif(record["stage"], lit("")).alias("stage"),
        nullif(record["split"], lit("")).alias("eval_set"),
        *[to_decimal(record[metric]).alias(metric) for metric in METRICS],
    )
    return publish_table(summaries, output_dir, "metric_summaries")


def collect_loss_histories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the per-epoch losses of each run and stage into ``loss_histories``. Invalid numbers become null."""
    files = _latest(spark, data_dir, col("file_name").endswith(HISTORY_SUFFIX))
    histories = _parse_csv_rows(files, *LOSSES).select(
        "run_id",
        strip_file_suffix(HISTORY_SUFFIX).alias("stage"),
        col("line_no").alias("epoch"),
        *[to_decimal(col("line")[loss]).alias(loss) for loss in LOSSES],
    )
    return publish_table(histories, output_dir, "loss_histories")


def collect_confusion_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cell of each stored confusion matrix, with its count normalized by the row maximum."""
    files = _latest(spark, data_dir, col("file_name").endswith(CONFUSION_SUFFIX))
    matrix_rows = files.withColumn("rows", parse_csv_rows(col("file_text"))).select(
        "run_id",
        strip_file_suffix(CONFUSION_SUFFIX).alias("matrix_name"),
        drop_first(get("rows", 0)).alias("predictions"),
        posexplode(drop_first(col("rows"))).alias("actual_no", "cells"),
    )
    counts = transform(
        "predictions", lambda _, index: to_count(get("cells", index + 1))
    )
    cells = matrix_rows.withColumn("counts", counts).select(
        "*", posexplode("counts").alias("predicted_no", "examples")
    )
    stage = regexp_extract("matrix_name", f"^({'|'.join(STAGES)})_", 1)
    return cells.select(
        "run_id",
        "matrix_name",
        "actual_no",
        "predicted_no",
        nullif(stage, lit("")).alias("stage"),
        get("cells", 0).alias("actual"),
        get("predictions", "predicted_no").alias("predicted"),
        "examples",
        when(
            col("examples").isNotNull(), safe_divide("examples", array_max("counts"))
        ).alias("intensity"),
    )


def stealth_weight_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each run's stealth weight at every step from the detection rates in its feedback log."""
    files = _latest(spark, data_dir, col("file_name") == FEEDBACK_FILE)
    return (
        files.withColumn(
            "rates", _parse_numeric_column(col("file_text"), "detection_rate")
        )
        .select(
            "run_id",
            "rates",
            posexplode(replay_weights("rates")).alias("step", "stealth_weight"),
        )
        .selectExpr(
            "run_id",
            "step + 1 AS step_no",
            "rates[step] AS detection_rate",
            "stealth_weight",
        )
    )


def report_attacker_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each run's attacker performance: detection rate and loss per feedback step, and final state.

    Writes an ``attacker_report`` per run as JSON, with the attacker's training settings if the run saved
    its state, and lists the runs whose feedback log is missing or empty in ``runs_without_attacker``.
    """
    texts = pivot_latest_texts(
        read_table(spark, data_dir, "run_files"),
        log=FEEDBACK_FILE,
        state=ATTACKER_STATE_FILE,
    )
    state = parse_json_object(col("state"), list(_ATTACKER_SETTINGS))
    histories = texts.select(
        "run_id",
        _parse_numeric_column(col("log"), "detection_rate").alias("detection_rates"),
        _parse_numeric_column(col("log"), "attacker_loss").alias("attacker_losses"),
        *[
            as_number(state[name], dtype).alias(name)
            for name, dtype in _ATTACKER_SETTINGS.items()
        ],
    )
    series = {
        "detection_rate": col("detection_rates"),
        "attacker_loss": col("attacker_losses"),
        "stealth_weight": replay_weights("detection_rates"),
    }
    final_cols = ("final_detection_rate", "final_loss", "stealth_weight")
    final_values = {
        name: try_element_at(values, lit(-1))
        for name, values in zip(final_cols, series.values(), strict=True)
    }
    history = arrays_zip(*series.values()).cast(
        f"array<struct<{', '.join(f'{name}: double' for name in series)}>>"
    )
    with publish(spark, output_dir) as output:
        runs = output.table(
            histories.withColumns({"rounds": size("detection_rates"), **final_values}),
            "attacker_runs",
        )
        runs_with_feedback = runs.filter("rounds > 0")
        reports = runs_with_feedback.select(
            "run_id",
            "rounds",
            *final_cols,
            *_ATTACKER_SETTINGS,
            history.alias("feedback_history"),
        )
        output.report(reports, "attacker_report.json", per=["run_id"])
        output.export(
            runs.filter("rounds = 0").select("run_id"), "runs_without_attacker.csv"
        )
    return runs_with_feedback.select(
        "run_id", "rounds", "detection_rates", "attacker_losses", *final_cols
    )


def align_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each run's baseline and robust validation losses by epoch. Missing losses default to 0."""
    histories = read_table(spark, data_dir, "run_files").filter(
        col("file_name").isin(*_HISTORY_FILES.values())
    )
    curves = _loss_curves(histories, "tabular_validation_loss")
    shared_epochs = least(*map(size, STAGES)).alias("shared_epochs")
    return curves.select(
        "run_id", shared_epochs, posexplode(arrays_zip(*STAGES)).alias("step", "pair")
    ).select(
        "run_id",
        (col("step") + 1).alias("epoch"),
        *[null_to_zero(col("pair")[stage]).alias(f"{stage}_loss") for stage in STAGES],
        (col("step") < col("shared_epochs")).alias("in_both"),
    )


def final_loss_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's final training loss per stage and the percentage reduction from baseline to robust, if any."""
    curves = _loss_curves(
        read_table(spark, data_dir, "run_files"), "tabular_train_loss"
    )
    final_losses = {stage: try_element_at(stage, lit(-1)) for stage in STAGES}
    baseline, robust = final_losses.values()
    return curves.select(
        "run_id",
        *[size(stage).alias(f"{stage}_epochs") for stage in STAGES],
        *[
            when(size(stage) > 0, loss).otherwise(0.0).alias(f"{stage}_loss")
            for stage, loss in final_losses.items()
        ],
        when(
            (baseline > 0) & (robust < baseline), percent(baseline - robust, baseline)
        ).alias("improvement_percent"),
    )


def compare_stage_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each run's baseline and robust test metrics, classifying each change as better, worse or same.

    Missing values default to 0. Writes ``stage_comparison`` as CSV.
    """
    files = _latest(spark, data_dir, col("file_name") == SUMMARY_FILE)
    stage_records = files.withColumn(
        "summary", parse_csv_records(col("file_text"), _SUMMARY_COLUMNS)
    ).select(
        "run_id",
        *[
            _first_summary_record(stage, "test_tabular").alias(stage)
            for stage in STAGES
        ],
    )
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            *[col(stage)[metric].alias(stage) for stage in STAGES],
        )
        for metric in METRICS
    ]
    baseline = col(BASELINE)
    robust = col(ROBUST)
    change = col("change_percent")
    improvement = when(col("metric").isin(*ERROR_RATES), -change).otherwise(change)
    comparison = (
        stage_records.select("run_id", inline(array(*metric_structs)))
        .withColumns({stage: null_to_zero(to_decimal(col(stage))) for stage in STAGES})
        .withColumn(
            "change_percent", when(baseline > 0, percent(robust - baseline, baseline))
        )
        .withColumn(
            "verdict",
            when(improvement > 0, "better")
            .when(improvement < 0, "worse")
            .otherwise("same"),
        )
    )
    with publish(spark, output_dir) as output:
        published = output.table(comparison, "stage_comparison")
        output.export(published, "stage_comparison.csv")
    return published


def run_dashboard_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's dashboard metrics from its manifest and summary. Missing or invalid values default to 0."""
    texts = pivot_latest_texts(
        read_table(spark, data_dir, "run_files"),
        manifest=MANIFEST_FILE,
        summary=SUMMARY_FILE,
    )
    manifest = col("manifest")
    row_count_keys = [f"{split}_rows" for split in SPLITS]
    parsed = texts.withColumns(
        {
            "manifest": parse_json_object(
                manifest, [*row_count_keys, "feature_count", "label_names"]
            ),
            "summary": parse_csv_records(
                col("summary"), ["stage", "split", "accuracy"]
            ),
        }
    )

    def get_accuracy(stage: str, eval_set: str) -> Column:
        return to_decimal(_first_summary_record(stage, eval_set)["accuracy"])

    metrics = {
        "total_samples": sum(
            as_number(manifest[key], "bigint") for key in row_count_keys
        ),
        "feature_count": as_number(manifest["feature_count"], "int"),
        "attack_classes": list_length(manifest["label_names"]) - 1,
        "baseline_accuracy": get_accuracy(BASELINE, "test_tabular"),
        "robust_accuracy": get_accuracy(ROBUST, "test_tabular"),
        "adversarial_detection": get_accuracy(ROBUST, "test_adversarial_tabular"),
    }
    return parsed.select(
        "run_id",
        *[null_to_zero(metric).alias(name) for name, metric in metrics.items()],
    )


def _latest(spark: SparkSession, data_dir: str, file_filter: Column) -> DataFrame:
    return get_latest_versions(read_table(spark, data_dir, "run_files"), file_filter)


def _parse_csv_rows(files: DataFrame, *column_names: str) -> DataFrame:
    """Explode CSV files into one row per record, with a 1-based ``line_no`` and the given columns in ``line``."""
    records = posexplode(parse_csv_records(col("file_text"), column_names)).alias(
        "line_no", "line"
    )
    return files.select("run_id", "file_name", records).withColumn(
        "line_no", col("line_no") + 1
    )


def _parse_numeric_column(csv_text: Column, column_name: str) -> Column:
    """Parse one column of CSV text into a numeric array."""
    return transform(
        parse_csv_records(csv_text, [column_name]),
        lambda record: to_decimal(record[column_name]),
    )


def _loss_curves(run_files: DataFrame, loss_col: str) -> DataFrame:
    """Return one row per run, with an array of per-epoch ``loss_col`` values for each stage."""
    texts = pivot_latest_texts(run_files, **_HISTORY_FILES)
    return texts.withColumns(
        {stage: _parse_numeric_column(col(stage), loss_col) for stage in STAGES}
    )


def _first_summary_record(stage: str, eval_set: str) -> Column:
    """Return the first ``summary`` record for the given stage and evaluation set."""
    return get(
        F.filter(
            "summary",
            lambda record: (record["stage"] == stage) & (record["split"] == eval_set),
        ),
        0,
    )
