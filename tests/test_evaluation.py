"""Tests for approximate ROC AUC and evaluation output files."""

import json

import numpy as np
import pytest

from flowsieve.plans import evaluation_sql
from flowsieve.plans.evaluation import (
    approx_roc_auc,
    evaluate_on_captures,
    evaluate_predictions,
)
from flowsieve.plans.run_reports import (
    collect_confusion_files,
    collect_metric_summaries,
    collect_run_metrics,
)
from flowsieve.schema import METRICS
from tests.made_up import START, make_line_rows, make_single_feature_model
from tests.support import (
    assert_same_rows,
    read_csv_parts,
    read_part_lines,
    roc_auc,
    run_sql,
    read_pandas_table,
    write_tables,
)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_approx_roc_auc_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_metrics = run_sql(evaluation_sql.EVALUATE_PREDICTIONS, data_dir).to_pylist()
    estimates = {
        tuple(row[:3]): row[3:] for row in approx_roc_auc(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_metrics)
    for row in exact_metrics:
        expected = (
            row["tp"] + row["fn"],
            row["tn"] + row["fp"],
            pytest.approx(row["roc_auc"], abs=0.005),
        )
        assert estimates[row["run_id"], row["stage"], row["eval_set"]] == expected


def test_approx_roc_auc_handles_tightly_clustered_scores(spark, tmp_path):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 600)
    signal = (labels + 2 * rng.random(600)) / 3
    scores = {
        "near 0": signal * 1e-30,
        "near 1": 1 - (1 - signal) * 1e-12,
        "in one band": 0.3 + signal * 1e-9,
    }
    rows = [
        (1, "robust", name, n, labels[n], values[n], START)
        for name, values in scores.items()
        for n in range(600)
    ]
    for row in approx_roc_auc(
        spark, write_tables(tmp_path, predictions=rows)
    ).collect():
        assert row.roc_auc == pytest.approx(
            roc_auc(labels, scores.pop(row.eval_set)), abs=0.005
        )
    assert not scores


def test_evaluation_writes_result_files(spark, tmp_path):
    cases = [(0, 0.1), (0, 0.6), *[(1, 0.9)] * 31]
    rows = [
        (7, "baseline", "test_tabular", n, *case, START) for n, case in enumerate(cases)
    ]
    rows += [(7, "robust", "test_adversarial_tabular", 1, 1, 0.9, START)]
    rows += [(8, "baseline", "test_tabular", 1, 0, 0.9, START)]
    evaluate_predictions(
        spark, write_tables(tmp_path, predictions=rows), str(tmp_path / "out")
    )
    output_dir = tmp_path / "out" / "v0001"

    def read_json_report(name, result):
        ((line,),) = read_part_lines(
            output_dir / name / "run_id=7" / f"result={result}"
        )
        return json.loads(line)

    report = read_json_report("classification_report.json", "baseline_test_tabular")
    assert report["0"] == pytest.approx(
        {"precision": 1.0, "recall": 0.5, "f1-score": 2 / 3, "support": 2}
    )
    assert report["macro avg"]["precision"] == pytest.approx(63 / 64) and report[
        "accuracy"
    ] == pytest.approx(32 / 33)
    assert "0" not in read_json_report(
        "classification_report.json", "robust_test_adversarial_tabular"
    )
    assert (
        read_json_report("metrics.json", "robust_test_adversarial_tabular")["roc_auc"]
        is None
    )
    assert read_part_lines(
        output_dir
        / "confusion_matrix.csv"
        / "run_id=7"
        / "result=baseline_test_tabular"
    ) == [[",pred_0,pred_1", "actual_0,1,1", "actual_1,0,31"]]
    (summary,) = read_part_lines(output_dir / "metrics_summary.csv" / "run_id=7")
    assert len(summary) == 3 and [summary] == read_part_lines(
        output_dir / "final_report.csv" / "run_id=7"
    )


def test_collectors_read_latest_multi_run_evaluation(spark, awkward_dir, tmp_path):
    stale_data_dir = write_tables(
        tmp_path / "old", predictions=[(99, "robust", "test_tabular", 1, 1, 0.9, START)]
    )
    evaluate_predictions(spark, stale_data_dir, f"{tmp_path}/runs")
    result = evaluate_predictions(spark, awkward_dir, f"{tmp_path}/runs")
    columns = ["run_id", "stage", "eval_set", *METRICS]
    for collect in (collect_run_metrics, collect_metric_summaries):
        assert_same_rows(
            collect(spark, str(tmp_path)).select(columns), result.select(columns)
        )
    matrices = collect_confusion_files(spark, str(tmp_path))
    cells = matrices.select("run_id", "matrix_name", "actual", "predicted", "examples")
    assert sorted(map(tuple, cells.collect())) == sorted(
        (
            row.run_id,
            f"{row.stage}_{row.eval_set}",
            f"actual_{cell // 2}",
            f"pred_{cell % 2}",
            row[name],
        )
        for row in result.collect()
        for cell, name in enumerate(("tn", "fp", "fn", "tp"))
    )


def test_evaluates_saved_detectors_on_new_captures(spark, tmp_path):
    # The detectors flag a duration of 10 or more in the last row.
    long_file_lines = [
        "Label,Flow Duration",
        *["BENIGN,4"] * 8,
        "BENIGN,12",
        "Sweep,10",
        "Sweep,8",
        ",99",
        "Sweep,inf",
        "a,1,2",
    ]
    files = {
        "day/long.csv": long_file_lines,
        "short.csv": ["Flow Duration,Label", "14,Benign"],
    }
    data_dir = write_tables(
        tmp_path, capture_lines=make_line_rows(files), **make_single_feature_model()
    )
    result = evaluate_on_captures(spark, data_dir, data_dir).where("stage = 'robust'")
    assert sorted(
        map(
            tuple,
            result.select(
                "file_path", "head", "tn", "fp", "fn", "tp", "roc_auc"
            ).collect(),
        )
    ) == [
        ("all", "sequence", 0, 0, 1, 1, None),
        ("all", "tabular", 8, 1, 1, 2, 25 / 27),
        ("day/long.csv", "sequence", 0, 0, 1, 1, None),
        ("day/long.csv", "tabular", 8, 1, 1, 1, 16 / 18),
        ("short.csv", "tabular", 0, 0, 0, 1, None),
    ]
    output_dir = tmp_path / "v0001"
    matrix = read_part_lines(
        output_dir / "confusion_matrix.csv" / "result=robust_captures_tabular"
    )
    assert matrix == [[",pred_0,pred_1", "actual_0,8,1", "actual_1,1,2"]]
    assert len(read_csv_parts(output_dir / "metrics_summary.csv")) == 4
    assert list(read_pandas_table(output_dir, "quarantine").line_text) == ["a,1,2"]
