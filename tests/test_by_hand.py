"""Tests that compare job output on a small synthetic dataset with manually calculated results."""

import json
import math

import pytest

from flowsieve.frames import create_local_dataframe
from flowsieve.jobs import all_jobs
from tests.made_up import START, at, flow, make_line_rows, make_single_feature_model
from tests.support import assert_same_rows, write_tables

SET = "test_tabular"
HISTORY_HEADER = "tabular_train_loss,tabular_validation_loss\n"
MANIFEST = {
    "train_rows": 6,
    "validation_rows": 2,
    "test_rows": 2,
    "feature_count": 1,
    "label_names": ["a", "b", "c"],
}
TRAIN_ROWS = [(1, 0, -2.0), (2, 0, -1.0), (3, 0, 0.0), (4, 1, 2.0)]
TEST_ROWS = [(5, 0, 0.5), (6, 1, 0.5), (7, 1, 3.0)]

TABLES = make_single_feature_model() | {
    # The baseline detector flags scaled durations >= 1; the robust detector flags those >= 0.
    "detectors": [
        (stage, bias, [1.0], bias, [0.0] * 9 + [1.0])
        for stage, bias in (("baseline", -1), ("robust", 0))
    ],
    "flows": [
        flow(1, 1, flow_duration=10.0),
        flow(2, 1, host=2, received=90_000, flow_duration=10.0),
        flow(3, 1, "Sweep", started=10, flow_duration=12.0),
        flow(4, 1, " BENIGN", started=3600, flow_duration=8.0),
        flow(5, 1, None, flow_duration=None),
    ],
    "training_rows": [
        (row_id, split, label, label, [value])
        for split, rows in (("train", TRAIN_ROWS), ("test", TEST_ROWS))
        for row_id, label, value in rows
    ],
    "synthetic_attacks": [
        (1, 1, 1, 4, [1.0]),
        (2, 1, 1, 4, [0.0]),
        (3, 2, 1, None, [-1.0]),
    ],
    "predictions": [
        (1, "baseline", SET, 1, 1, 0.15, START),
        (1, "baseline", SET, 2, 0, 0.1, START),
        (1, "baseline", SET, 3, 0, 0.6, START),
        (1, "robust", SET, 1, 1, 0.9, START),
        (1, "robust", SET, 2, 0, 0.1, START),
    ],
    "run_files": [
        (
            1,
            "baseline_training_history.csv",
            START,
            HISTORY_HEADER + "0.9,0.8\n0.5,0.6",
        ),
        (1, "robust_training_history.csv", START, HISTORY_HEADER + "0.4,0.7"),
        (1, "training_manifest.json", START, json.dumps(MANIFEST)),
        (
            1,
            "metrics_summary.csv",
            START,
            f"stage,split,accuracy\nbaseline,{SET},0.5\nrobust,{SET},0.75",
        ),
        (1, "attacker_feedback.csv", START, "detection_rate\n1.0\n1.0\n0.8"),
    ],
    "score_requests": [(1, 1, START, '[{"Flow Duration": 1, "x": 1}, {}]')] * 2
    + [(2, 1, START, "[]")],
    "upload_lines": make_line_rows(
        {"a.csv": ["Note,Flow Duration", "x,2.5", "x,-inf", "x,oops", "x,1,2"]}
    ),
}

EXPECTED = {
    "cleaning_audit": [
        ("BENIGN", 3, 0, 0, 1, 2, 0, 2),
        ("Sweep", 1, 0, 0, 0, 1, 0, 1),
        ("nan", 1, 1, 0, 0, 0, 0, 0),
    ],
    "encode_labels": [
        *[(flow_id, "BENIGN", 0, 0) for flow_id in (1, 2, 4)],
        (3, "Sweep", 1, 1),
        (5, "nan", 2, 1),
    ],
    "label_shares": [
        (1, "BENIGN", 1, 3, 60.0, 0),
        (2, "Sweep", 1, 1, 20.0, 1),
        (3, "nan", 1, 1, 20.0, 1),
    ],
    "merge_daily_flows": [
        (at(0).date(), 4, 1, 0, 0, 3, 3),
        (at(90_000).date(), 1, 0, 1, 0, 0, 3),
    ],
    "score_raw_flows": [
        *[(flow_id, True, 0.268941, 0.5, 1) for flow_id in (1, 2)],
        (3, True, 0.5, 0.731059, 1),
        (4, True, 0.119203, 0.268941, 0),
        (5, False, None, None, None),
    ],
    "hourly_threat_level": [
        (at(0), 3, 3, 2, 100.0, "CRITICAL"),
        (at(3600), 1, 0, 0, 0.0, "LOW"),
    ],
    "split_class_counts": [
        ("train", 0, "BENIGN", 3, 4, 3 / 4, 3 / 4),
        ("train", 1, "Sweep", 1, 4, 1 / 4, 1 / 3),
        ("test", 0, "BENIGN", 1, 3, 1 / 3, 1 / 4),
        ("test", 1, "Sweep", 2, 3, 2 / 3, 2 / 3),
    ],
    "training_manifest": [(1, ["BENIGN", "Sweep"], 4, 0, 3, 0, 0, 0, 1, 0, 3.0, 4, 2)],
    "class_centroids": [(0, 0, 3, [-1.0], 0.0), (1, 1, 1, [2.0], 9.0)],
    "detection_by_class": [
        ("test", 0, "BENIGN", 1, 0, 1, 0.0, 1.0),
        ("test", 1, "Sweep", 2, 1, 2, 0.5, 1.0),
    ],
    "detection_by_round": [
        (0, 3, 1, 2, 100 / 3, 200 / 3, 200 / 3, 100.0, 50.0),
        (1, 2, 1, 2, 50.0, 100.0, 50.0, 100.0, 100.0),
        (2, 1, 0, 0, 0.0, 0.0, 100.0, None, 0.0),
    ],
    "synthetic_drift": [(1, 2, 2, 2.5, 2.25, 0.4875), (2, 1, 1, 9.0, 0.0, 1.35)],
    "counter_measures_by_class": [(1, "timeout", 2, 2, "Flow Duration")],
    "augment_training_rows": [
        *[
            ("real", row_id, row_id - 1, label, label, [value])
            for row_id, label, value in TRAIN_ROWS
        ],
        ("synthetic", 3, 4, 1, 1, [-1.0]),
        ("synthetic", 1, 5, 1, 1, [1.0]),
        ("synthetic", 2, 6, 1, 1, [0.0]),
    ],
    "evaluate_predictions": [
        (1, "baseline", SET, 1, 1, 1, 0, 1 / 3, 0.0, 0.0, 0.0, 0.5, 0.5, 1.0),
        (1, "robust", SET, 1, 0, 0, 1, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0),
    ],
    "stage_verdict_changes": [(1, SET, 1, 0, 1, 0, 1, 0, 0.5)],
    "align_loss_curves": [(1, 1, 0.8, 0.7, True), (1, 2, 0.6, 0.0, False)],
    "final_loss_improvement": [(1, 2, 1, 0.5, 0.4, 20.0)],
    "run_dashboard_figures": [(1, 10, 1, 2, 0.5, 0.75, 0.0)],
    "stealth_weight_schedule": [
        (1, 1, 1.0, 0.43),
        (1, 2, 1.0, 0.51),
        (1, 3, 0.8, 0.48),
    ],
    "validate_score_requests": [
        (1, 2, "ok", 2, 1, ["x"], 0),
        (2, 1, "wrong_shape", None, None, None, None),
    ],
    "answer_score_requests": [
        (1, 0, 0.731059, 1, None, None),
        (1, 1, 0.5, 1, None, None),
    ],
    "align_upload_features": [
        ("a.csv", 1, [2.5], 0, 0),
        ("a.csv", 2, [-math.inf], 0, 0),
        ("a.csv", 3, [0.0], 0, 1),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tiny"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, tiny_dir, name):
    result = all_jobs()[name](spark, tiny_dir)
    assert_same_rows(
        result, create_local_dataframe(spark, EXPECTED[name], result.schema)
    )
