"""End-to-end tests for training runs: metrics, output files and restart behavior."""

import shutil
from pathlib import Path

import pytest

from flowsieve.plans import uploads_sql
from flowsieve.plans.evaluation import evaluate_predictions
from flowsieve.plans.evasion import detection_by_round, top_feature_shifts
from flowsieve.plans.hardening import train_and_harden_detectors
from flowsieve.plans.run_reports import (
    collect_confusion_files,
    collect_loss_histories,
    collect_run_metrics,
    run_dashboard_figures,
    stealth_weight_schedule,
)
from flowsieve.plans.runs import end_to_end_run, simulate_staged_run_restart
from flowsieve.schema import METRICS, STAGES
from flowsieve.settings import TrainOptions
from tests.support import assert_same_rows, sample_data_dir, run_sql, read_pandas_table

FAST_TRAIN_OPTIONS = TrainOptions(detector="linear", epochs=2, feedback_rounds=1)


@pytest.fixture(scope="module")
def hardened(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("hardened")
    return train_and_harden_detectors(spark, sample_dir, f"{output_dir}/runs"), str(
        output_dir
    )


def test_hardening_preserves_clean_metrics_and_improves_adversarial_recall(
    hardened, sample_dir
):
    metrics_pdf = hardened[0].toPandas().set_index(["stage", "eval_set"]).sort_index()
    test_labels = (
        read_pandas_table(sample_dir, "training_rows")
        .query("split_name == 'test'")
        .sort_values("row_id")
        .label_binary
    )
    expected_counts = {
        "tabular": (len(test_labels), test_labels.sum()),
        "sequence": (len(test_labels) - 9, test_labels.iloc[9:].sum()),
    }
    assert len(metrics_pdf) == 12
    for (head, (example_count, attack_count)), min_roc_auc in zip(
        expected_counts.items(), (0.9, 0.75), strict=True
    ):
        for stage in STAGES:
            clean = metrics_pdf.loc[stage, f"test_{head}"]
            adversarial = metrics_pdf.loc[stage, f"test_adversarial_{head}"]
            assert (clean.examples, clean.attacks) == (
                example_count,
                attack_count,
            ) and clean.roc_auc >= min_roc_auc
            assert adversarial.examples == adversarial.attacks == attack_count
        adversarial_recall = metrics_pdf.recall[:, f"test_adversarial_{head}"]
        assert adversarial_recall["robust"] > adversarial_recall["baseline"]
        false_positive_rate = metrics_pdf.false_positive_rate[:, f"test_{head}"]
        assert false_positive_rate["robust"] <= false_positive_rate["baseline"] + 0.02


def test_default_run_on_balanced_captures_has_true_negatives(spark, tmp_path):
    end_to_end_run(spark, sample_data_dir("sf0.1"), str(tmp_path))
    metrics_pdf = read_pandas_table(tmp_path / "train" / "v0001", "metrics").query(
        "eval_set in ('test_tabular', 'test_sequence')"
    )
    assert len(metrics_pdf) == 4 and (metrics_pdf.tn > 0).all()


def test_run_reports_read_training_output(spark, hardened):
    metrics_df, output_dir = hardened
    columns = ["stage", "eval_set", *METRICS]
    assert_same_rows(
        collect_run_metrics(spark, output_dir).select(columns),
        metrics_df.select(columns),
    )
    assert collect_confusion_files(spark, output_dir).count() == 12 * 4
    assert collect_loss_histories(spark, output_dir).dropna().count() == 2 * 18
    assert stealth_weight_schedule(spark, output_dir).count() == 2
    dashboard_row = run_dashboard_figures(spark, output_dir).first()
    assert (
        dashboard_row.run_id,
        dashboard_row.feature_count,
        dashboard_row.attack_classes,
    ) == (1, 66, 14)
    assert dashboard_row.robust_accuracy > 0.5


def test_evaluation_and_evasion_jobs_read_training_output(spark, hardened, sample_dir):
    metrics_df = hardened[0]
    run_dir = f"{hardened[1]}/runs"
    columns = ["stage", "eval_set", *METRICS]
    assert_same_rows(
        evaluate_predictions(spark, run_dir).select(columns), metrics_df.select(columns)
    )
    expected_percents = {
        row.step_no: 100 * row.detection_rate
        for row in stealth_weight_schedule(spark, hardened[1]).collect()
    }
    rows_by_round = {
        row.round_id: row for row in detection_by_round(spark, run_dir).collect()
    }
    assert {
        step: rows_by_round[step].baseline_percent for step in (1, 2)
    } == pytest.approx(expected_percents)
    assert (
        top_feature_shifts(spark, sample_dir, run_dir).count()
        == 5 * rows_by_round[0].samples
    )


def export_table_files(data_dir: str, table: str, output_dir: Path) -> str:
    for file_path, lines_pdf in (
        read_pandas_table(data_dir, table).sort_values("line_no").groupby("file_path")
    ):
        (output_dir / file_path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / file_path).write_text("\n".join(lines_pdf.line_text) + "\n")
    return str(output_dir)


def test_end_to_end_run_on_real_files(spark, sample_dir, tmp_path):
    export_table_files(sample_dir, "capture_lines", tmp_path / "captures")
    upload_dir = export_table_files(sample_dir, "upload_lines", tmp_path / "handed in")
    result_pdf = end_to_end_run(
        spark,
        str(tmp_path),
        f"{tmp_path}/out",
        upload_dir=upload_dir,
        training=FAST_TRAIN_OPTIONS,
    ).toPandas()

    model_dir = tmp_path / "out" / "train" / "v0001"
    for table in ("model_features", "detectors"):
        read_pandas_table(model_dir, table).to_parquet(tmp_path / f"{table}.parquet")
    shutil.copyfile(
        f"{sample_dir}/upload_lines.parquet", tmp_path / "upload_lines.parquet"
    )
    expected = run_sql(uploads_sql.SCORE_UPLOAD_FOLDER, str(tmp_path))
    scores_df = spark.read.parquet(f"{tmp_path}/out/score/v0001/scores.parquet")
    assert_same_rows(scores_df.select(expected.column_names), expected)

    assert len(result_pdf) == 12 and set(result_pdf.scored_rows) == {expected.num_rows}
    assert set(result_pdf.prepared_rows) == {
        len(read_pandas_table(tmp_path / "out" / "prepare" / "v0001", "training_rows"))
    }


def test_interrupted_run_resumes(spark, sample_dir, tmp_path):
    run_log = {
        row[:2]: row[2:]
        for row in simulate_staged_run_restart(
            spark, sample_dir, str(tmp_path), FAST_TRAIN_OPTIONS
        ).collect()
    }
    row_count = len(read_pandas_table(tmp_path / "prepare" / "v0001", "training_rows"))
    assert [
        [run_log[attempt, step] for step in ("prepare", "train", "report")]
        for attempt in (1, 2, 3)
    ] == [
        [("ran", row_count), ("stopped", None), ("not_reached", None)],
        [("skipped", row_count), ("ran", 12), ("ran", 12)],
        [("skipped", row_count), ("skipped", 12), ("ran", 12)],
    ]
    assert (tmp_path / "train" / "v0001" / "baseline_detectors.parquet").exists()
    assert not (tmp_path / "train" / "v0001" / "_COMPLETE").exists()
