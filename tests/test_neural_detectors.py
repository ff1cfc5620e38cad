"""Tests for hardening neural detectors, with each scoring path checked against a direct forward pass."""

import numpy as np
import pytest

from flowsieve.models.saved import load_serving_model
from flowsieve.plans.evasion import detection_by_round, synthetic_attack_windows
from flowsieve.plans.hardening import train_and_harden_detectors
from flowsieve.plans.scoring import hourly_threat_level, score_raw_flows
from flowsieve.plans.uploads import align_upload_features, score_upload_folder
from flowsieve.settings import TrainOptions
from flowsieve.streaming.flows import stream_alert_counts
from flowsieve.streaming.runner import StreamOptions
from tests.support import read_pandas_table


@pytest.fixture(scope="module")
def run(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("neural")
    options = TrainOptions(detector="network", attacker="network", attacker_epochs=5)
    return (
        train_and_harden_detectors(spark, sample_dir, str(output_dir), options),
        f"{output_dir}/v0001",
    )


@pytest.fixture(scope="module")
def neural_dir(run):
    return run[1]


def reference_probabilities(head, windows) -> np.ndarray:
    """Return per-window probabilities for input of shape (window, step, feature); non-finite inputs yield NaN."""
    steps = np.asarray(windows, float).swapaxes(0, 1)
    with np.errstate(all="ignore"):
        return 1 / (
            1
            + np.exp(
                -sum(
                    head.network.run(rows)[0][:, step]
                    for step, rows in enumerate(steps)
                )
            )
        )


def test_neural_detectors_have_high_recall_and_low_false_positive_rate(run):
    for row in run[0].where("eval_set IN ('test_tabular', 'test_sequence')").collect():
        assert (
            row.roc_auc >= 0.98
            and row.recall >= 0.9
            and row.false_positive_rate <= 0.06
        )


def test_raw_flow_scores_and_alerts_match_reference(spark, sample_dir, neural_dir):
    scaler, detector = load_serving_model(spark, neural_dir)
    flows = read_pandas_table(sample_dir, "flows").sort_values("flow_id")
    expected = reference_probabilities(
        detector.row,
        ((flows[scaler.columns].to_numpy() - scaler.center) / scaler.spread)[:, None],
    )
    scores = (
        score_raw_flows(spark, sample_dir, model_dir=neural_dir)
        .toPandas()
        .sort_values("flow_id")
    )
    assert np.allclose(scores.robust_probability, expected, atol=1e-6, equal_nan=True)

    flagged = flows[(expected >= 0.5) & flows.started_at.notna()]
    assert hourly_threat_level(
        spark, sample_dir, neural_dir
    ).toPandas().flagged.sum() == len(flagged)
    on_time = flagged.host_id.notna() & (
        (flagged.received_at - flagged.started_at).dt.total_seconds() <= 600
    )
    alerts = stream_alert_counts(
        spark, sample_dir, None, neural_dir, StreamOptions(replay_batches=1)
    )
    assert alerts.toPandas().alerts.sum() == on_time.sum()


def test_upload_window_scores_match_reference(spark, sample_dir, neural_dir):
    _, detector = load_serving_model(spark, neural_dir)
    aligned = (
        align_upload_features(spark, sample_dir, neural_dir)
        .toPandas()
        .sort_values("line_no")
    )
    scores = (
        score_upload_folder(spark, sample_dir, model_dir=neural_dir)
        .toPandas()
        .sort_values("row_no")
    )
    largest_file = aligned.file_path.mode()[0]
    rows = np.stack(aligned.features[aligned.file_path == largest_file])
    expected = reference_probabilities(
        detector.window, [rows[start : start + 10] for start in range(len(rows) - 9)]
    )
    actual = scores.window_probability[scores.file_path == largest_file].to_numpy()[9:]
    assert np.allclose(actual, expected, atol=1e-6, equal_nan=True)


def test_synthetic_attack_scores_match_reference(spark, sample_dir, neural_dir):
    _, detector = load_serving_model(spark, neural_dir)
    windows = synthetic_attack_windows(
        spark, sample_dir, model_dir=neural_dir
    ).collect()
    expected = reference_probabilities(detector.window, [row.steps for row in windows])
    assert np.allclose([row.robust_probability for row in windows], expected, atol=1e-6)
    is_detected = (
        reference_probabilities(
            detector.row,
            np.stack(read_pandas_table(sample_dir, "synthetic_attacks").features)[
                :, None
            ],
        )
        >= 0.5
    )
    total = (
        detection_by_round(spark, sample_dir, neural_dir).where("round_id = 0").first()
    )
    assert total.robust_detected == is_detected.sum()
