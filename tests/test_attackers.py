"""Tests for synthetic attacks: value bounds, diversity, class distributions and detector feedback."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from flowsieve.models.attacker_networks import NetworkAttacker
from flowsieve.models.stealth import INITIAL_WEIGHT, next_weight
from flowsieve.plans.attacks import (
    attacker_feedback_rounds,
    sample_saved_attacker,
    synthesize_attacks,
    train_attacker_networks,
)
from flowsieve.settings import TrainOptions
from tests.support import (
    assert_same_rows,
    read_csv_parts,
    sample_data_dir,
    read_json_lines,
    read_part_lines,
    read_pandas_table,
    write_tables,
)

# The sample data has so few attacks that it needs a smaller batch size and a higher learning rate.
SMALL_DATA_OPTIONS = TrainOptions(
    attacker="network", batch_size=16, attacker_learning_rate=0.0005
)


def assert_match_class_distributions(
    samples: pd.DataFrame, attacks: pd.DataFrame
) -> None:
    vectors = np.stack(samples.features)
    assert np.abs(vectors).max() <= 1 and len(np.unique(vectors, axis=0)) == len(
        vectors
    )
    for label_id, real in attacks.groupby("label_id"):
        synthetic = vectors[samples.label_id == label_id]
        clipped = np.stack(real.features).clip(-1, 1)
        if len(synthetic) >= 30:
            assert (
                np.sqrt(np.square(synthetic.mean(axis=0) - clipped.mean(axis=0)).mean())
                <= 0.15
            )
            assert (
                0.25 <= synthetic.var(axis=0).mean() / clipped.var(axis=0).mean() <= 4
            )


def train_attacks(data_dir: str) -> pd.DataFrame:
    return read_pandas_table(data_dir, "training_rows").query(
        "split_name == 'train' and label_binary == 1"
    )


def test_synthetic_attacks_match_class_distributions(spark):
    data_dir = sample_data_dir("sf0.1")
    samples = synthesize_attacks(spark, data_dir).toPandas()
    attacks = train_attacks(data_dir)
    assert sorted(samples.sample_no) == list(range(1, 3 * len(attacks) // 4 + 1))
    assert_match_class_distributions(samples, attacks)


def test_samples_are_deterministic_and_distinct_for_identical_extreme_attacks(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, training_rows=[(n, "train", 4, 1, [5.0, -5.0]) for n in range(100)]
    )
    samples = synthesize_attacks(spark, data_dir)
    assert samples.select("features").distinct().count() == 75
    assert_same_rows(samples, synthesize_attacks(spark, data_dir))


def test_attacker_raises_without_training_attacks(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, training_rows=[(1, "train", 0, 0, [0.0]), (2, "test", 1, 1, [1.0])]
    )
    for job in (synthesize_attacks, sample_saved_attacker):
        with pytest.raises(ValueError, match="no attack"):
            job(spark, data_dir)


def test_stealth_weight_updates_and_bounds():
    assert next_weight(next_weight(INITIAL_WEIGHT, 1.0), 1.0) == pytest.approx(0.51)
    assert next_weight(INITIAL_WEIGHT, 0.8) == pytest.approx(0.32)
    assert (next_weight(1.19, 0.9), next_weight(0.11, 0.0)) == (1.2, 0.1)


def test_feedback_makes_attacks_harder_to_detect(spark, tmp_path):
    data_dir = sample_data_dir("sf0.1")
    detector = (
        read_pandas_table(data_dir, "detectors").set_index("stage").loc["baseline"]
    )
    validation = read_pandas_table(data_dir, "training_rows").query(
        "split_name == 'validation'"
    )

    def predict_proba(rows):
        return 1 / (
            1
            + np.exp(
                -np.stack(rows.features) @ detector.row_weights - detector.row_bias
            )
        )

    weight, mean_scores = INITIAL_WEIGHT, []
    for _, samples in (
        attacker_feedback_rounds(spark, data_dir, str(tmp_path))
        .toPandas()
        .groupby("round_id")
    ):
        assert sorted(samples.sample_no) == list(
            range(1, validation.label_binary.sum() + 1)
        )
        assert np.allclose(samples.attack_probability, predict_proba(samples))
        detection_rate = (samples.attack_probability >= 0.5).mean()
        weight = next_weight(weight, detection_rate)
        assert np.allclose(
            samples[["detection_rate", "stealth_weight"]], [detection_rate, weight]
        )
        mean_scores.append(samples.attack_probability.mean())
    benign_mean, attack_mean = (
        predict_proba(rows).mean() for _, rows in validation.groupby("label_binary")
    )
    assert benign_mean < mean_scores[1] < mean_scores[0] < attack_mean
    assert len(read_part_lines(tmp_path / "v0001" / "attacker_feedback.csv")[0]) == 3


def test_attacker_centroid_error_approaches_real_class_variance(
    spark, sample_dir, tmp_path
):
    history = train_attacker_networks(
        spark,
        sample_dir,
        str(tmp_path),
        replace(SMALL_DATA_OPTIONS, attacker_epochs=15),
    ).toPandas()
    assert (
        list(history.epoch) == list(range(1, 16))
        and np.isfinite(history.to_numpy()).all()
    )
    class_features = [
        np.stack(rows.features).clip(-1, 1)
        for _, rows in train_attacks(sample_dir).groupby("label_id")
    ]
    real_error = np.square(
        np.vstack([rows - rows.mean(axis=0) for rows in class_features])
    ).mean()
    mismatch = (history.centroid_error - real_error).abs()
    assert mismatch.iloc[-1] < 0.8 * mismatch.iloc[0]
    assert (
        np.abs(
            np.stack(read_pandas_table(tmp_path / "v0001", "synthetic_rows").features)
        ).max()
        <= 1
    )


def test_network_attacker_restores_from_checkpoint(spark, sample_dir, tmp_path):
    samples = synthesize_attacks(spark, sample_dir, str(tmp_path), SMALL_DATA_OPTIONS)
    restored = NetworkAttacker.load(spark, f"{tmp_path}/v0001")
    assert_same_rows(restored.sample(spark, samples.count(), 42, "train"), samples)
    assert_match_class_distributions(
        restored.sample(spark, 3000, 1, "more").toPandas(), train_attacks(sample_dir)
    )


def test_saved_attacker_is_sampled_without_retraining(
    spark, sample_dir, tmp_path, monkeypatch
):
    checkpoint = tmp_path / "attacker"
    rows = read_pandas_table(sample_dir, "training_rows")
    first_run_df = sample_saved_attacker(
        spark, sample_dir, f"{tmp_path}/out", str(checkpoint)
    )
    mtimes = {path: path.stat().st_mtime_ns for path in checkpoint.rglob("*")}
    monkeypatch.delattr("flowsieve.plans.attacks.train_network_attacker")
    assert_same_rows(
        sample_saved_attacker(spark.newSession(), sample_dir, None, str(checkpoint)),
        first_run_df,
    )

    samples = first_run_df.toPandas()
    for split, attacks in rows.query(
        "split_name != 'train' and label_binary == 1"
    ).groupby("split_name"):
        assert sorted(samples.sample_no[samples.split_name == split]) == list(
            range(1, len(attacks) + 1)
        )
        written = read_csv_parts(
            tmp_path
            / "out"
            / "v0001"
            / "adversarial_samples.csv"
            / f"split_name={split}"
        )
        assert written.shape == (len(attacks), 68) and list(written.columns[-2:]) == [
            "label_id",
            "label_binary",
        ]
    by_class = train_attacks(sample_dir).groupby("label_id").features
    centroids = by_class.apply(
        lambda vectors: np.stack(vectors).clip(-1, 1).mean(axis=0)
    )
    known_class_samples = samples[samples.label_id.isin(centroids.index)]
    errors = np.square(
        np.stack(known_class_samples.features)[:, None]
        - np.stack(centroids[known_class_samples.label_id])
    ).sum(axis=2)
    assert errors.diagonal().mean() <= 0.9 * errors.mean()

    single_class_samples = sample_saved_attacker(
        spark, sample_dir, None, str(checkpoint), 7, (int(centroids.index[0]),)
    ).toPandas()
    assert list(single_class_samples.label_id) == [centroids.index[0]] * 14
    assert mtimes == {path: path.stat().st_mtime_ns for path in checkpoint.rglob("*")}
    settings = {
        "noise_size": 32,
        "epochs": 40,
        "batch_size": 64,
        "learning_rate": 0.0002,
    }
    state = read_json_lines(checkpoint / "v0001" / "attacker_state.json")
    assert state == [{"stealth_weight": 0.35, **settings, "feedback_history": []}]
