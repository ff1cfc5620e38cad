"""End-to-end pipelines. Preparation, training and reporting each write to their own output subdirectory."""

from collections.abc import Callable, Iterator
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowsieve.frames import create_local_dataframe
from flowsieve.plans.hardening import run_hardening_stage, train_and_harden_detectors
from flowsieve.plans.preparation import run_preparation_stage
from flowsieve.plans.run_reports import parse_metrics_files
from flowsieve.plans.uploads import score_upload_folder
from flowsieve.settings import PrepareOptions, TrainOptions
from flowsieve.sinks.outputs import StageResult, get_latest_published_path, run_once
from flowsieve.sources.folders import read_run_folder
from flowsieve.sources.tables import read_table, resolve_table_path
from flowsieve.storage import new_unique_path

# Pipeline steps in execution order, mapped to their main output tables.
STEPS = {"prepare": "training_rows", "train": "metrics", "report": "run_metrics"}


def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    capture_dir: str | None = None,
    upload_dir: str | None = None,
    preparation: PrepareOptions = PrepareOptions(),
    training: TrainOptions = TrainOptions(),
    rerun: bool = False,
) -> DataFrame:
    """Prepare the captures, train and harden detectors on them, and score the uploads with the new model.

    Each step reads only the previous step's output. Returns the main metrics per stage and evaluation set,
    with the prepared and scored row counts.
    """
    output_dir = output_dir or new_unique_path(spark, "output")
    prepared_dir = run_preparation_stage(
        spark, data_dir, f"{output_dir}/prepare", capture_dir, preparation, rerun
    ).path
    metrics = train_and_harden_detectors(
        spark, prepared_dir, f"{output_dir}/train", training, rerun
    )
    scores = score_upload_folder(
        spark, data_dir, f"{output_dir}/score", f"{output_dir}/train", upload_dir
    )
    return metrics.select(
        "stage",
        "eval_set",
        lit(read_table(spark, prepared_dir, "training_rows").count())
        .cast("bigint")
        .alias("prepared_rows"),
        lit(scores.count()).cast("bigint").alias("scored_rows"),
        "examples",
        "accuracy",
        "recall",
        "roc_auc",
    )


def run_steps(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    preparation: PrepareOptions = PrepareOptions(),
    training: TrainOptions = TrainOptions(),
    on_saved: Callable[[str], None] = lambda stage: None,
) -> Iterator[StageResult]:
    """Run ``STEPS`` in order, yielding each result. Completed steps are skipped, but the report is always rebuilt."""
    prepare_result = run_preparation_stage(
        spark, source_dir, f"{output_dir}/prepare", None, preparation
    )
    yield prepare_result
    yield run_hardening_stage(
        spark, prepare_result.path, f"{output_dir}/train", training, on_saved=on_saved
    )
    metrics = parse_metrics_files(read_run_folder(spark, f"{output_dir}/train"))
    yield run_once(
        spark,
        f"{output_dir}/report",
        lambda output: output.table(metrics, "run_metrics"),
        rerun=True,
    )


def simulate_staged_run_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training: TrainOptions = TrainOptions(),
) -> DataFrame:
    """Simulate crash recovery on the output storage: abort a run after its baseline is saved, then restart it twice.

    Returns one row per attempt and step, with the action taken and the published row count after the
    attempt. The second attempt should resume at training, and the third should rerun only the report.
    """
    output_dir = output_dir or new_unique_path(spark, "output")
    log = []
    for attempt, on_saved in enumerate((_simulate_crash, _no_op, _no_op), start=1):
        actions = []
        try:
            for result in run_steps(
                spark, data_dir, output_dir, training=training, on_saved=on_saved
            ):
                actions.append("skipped" if result.skipped else "ran")
        except _SimulatedCrash:
            actions.append("stopped")
        for step, action in zip_longest(STEPS, actions, fillvalue="not_reached"):
            log.append(
                (
                    attempt,
                    step,
                    action,
                    _count_published_rows(spark, f"{output_dir}/{step}", STEPS[step]),
                )
            )
    return create_local_dataframe(
        spark, log, "attempt int, step string, action string, output_rows bigint"
    )


def _count_published_rows(spark: SparkSession, step_dir: str, table: str) -> int | None:
    path = get_latest_published_path(spark, step_dir)
    return (
        spark.read.parquet(resolve_table_path(spark, path, table)).count()
        if path
        else None
    )


class _SimulatedCrash(Exception):
    """Raised to abort an attempt without cleanup or completion markers, as in a real crash."""


def _simulate_crash(stage: str) -> None:
    raise _SimulatedCrash(f"Stopped after saving the {stage} detectors.")


def _no_op(stage: str) -> None:
    """Let the run continue."""
