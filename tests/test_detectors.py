"""Tests for detector performance on held-out rows and for network computations against reference formulas."""

import math

import numpy as np
import pandas as pd
import pytest

from flowsieve.models.epochs import Shards, sharded
from flowsieve.models.network import Network
from flowsieve.plans.scoring import (
    score_raw_flows,
    score_with_network,
    weighted_log_loss,
)
from flowsieve.plans.training import (
    compare_balance_strategies,
    detector_loss_history,
    train_attack_type_classifier,
    train_network_detector,
    train_row_detector,
    train_window_detector,
)
from flowsieve.schema import LOSSES
from flowsieve.settings import TrainOptions
from tests import made_up
from tests.support import (
    sample_data_dir,
    roc_auc,
    session_setting,
    read_pandas_table,
    write_tables,
)


@pytest.fixture(scope="module")
def prepared(sample_dir):
    return (
        read_pandas_table(sample_dir, "training_rows").set_index("row_id").sort_index()
    )


def compute_test_auc(scores: pd.DataFrame) -> float:
    assert scores.attack_probability.between(0, 1).all()
    assert (scores.predicted_binary_label == (scores.attack_probability >= 0.5)).all()
    test_scores = scores.query("split_name == 'test'")
    return roc_auc(test_scores.label_binary, test_scores.attack_probability)


def test_row_detector(spark, sample_dir, prepared):
    scores = train_row_detector(spark, sample_dir).toPandas()
    assert sorted(scores.row_id) == list(prepared.query("split_name != 'train'").index)
    positive_rates = (
        scores.query("split_name == 'test'")
        .groupby("label_binary")
        .predicted_binary_label.mean()
    )
    assert (
        compute_test_auc(scores) >= 0.9
        and positive_rates[1] >= 0.75
        and positive_rates[0] <= 0.2
    )


@pytest.mark.parametrize("label", [0, 1])
def test_row_detector_handles_single_class(spark, tmp_path, label):
    rows = [
        (n, "train" if n < 5 else "test", label, label, [float(n), 1.0])
        for n in range(7)
    ]
    scores = train_row_detector(
        spark, write_tables(tmp_path, training_rows=rows)
    ).collect()
    assert [row.predicted_binary_label for row in scores] == [label, label]


def test_window_detector(spark, sample_dir, prepared):
    scores = train_window_detector(spark, sample_dir).toPandas()
    window_end_rows = (
        prepared.query("split_name != 'train'").groupby("split_name").tail(-9)
    )
    assert (
        dict(zip(scores.last_row_id, scores.label_binary, strict=True))
        == window_end_rows.label_binary.to_dict()
    )
    assert compute_test_auc(scores) >= 0.75


def test_network_detector_is_saved_for_scoring(spark, sample_dir, tmp_path):
    scores = (
        train_network_detector(spark, sample_dir, str(tmp_path))
        .toPandas()
        .set_index("row_id")
    )
    assert compute_test_auc(scores) >= 0.9
    reloaded_scores = (
        score_with_network(spark, sample_dir, str(tmp_path / "v0001"))
        .toPandas()
        .set_index("row_id")
    )
    assert np.allclose(
        reloaded_scores.attack_probability[scores.index], scores.attack_probability
    )


def test_warns_when_fit_does_not_converge(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("flowsieve.models.regression._MAX_ITERATIONS", 2)
    with pytest.warns(RuntimeWarning, match="not converged"):
        train_row_detector(spark, awkward_dir)


@pytest.mark.filterwarnings("error:.*not converged")
def test_attack_type_classifier(spark, sample_dir):
    predictions = (
        train_attack_type_classifier(spark, sample_dir)
        .toPandas()
        .query("split_name == 'test'")
    )
    is_correct = predictions.predicted_label_id == predictions.label_id
    assert (
        is_correct.mean() >= 0.65
        and is_correct.groupby(predictions.label_id).mean().mean() >= 0.65
    )
    label_names = (
        read_pandas_table(sample_dir, "label_names").set_index("label_id").label
    )
    assert list(predictions.predicted_label) == list(
        label_names[predictions.predicted_label_id]
    )
    assert predictions.confidence.between(0, 1, inclusive="right").all()


def test_final_epoch_loss_matches_saved_detectors(
    spark, sample_dir, prepared, tmp_path
):
    history = (
        detector_loss_history(spark, sample_dir, str(tmp_path))
        .toPandas()
        .set_index("epoch")
        .sort_index()
    )
    assert list(history.index) == list(range(1, 19))
    assert (history.loc[18, list(LOSSES[:2])] < history.loc[1, list(LOSSES[:2])]).all()

    attack_rate = prepared.query("split_name == 'validation'").label_binary.mean()
    weighted_priors = np.array(
        [history.attack_weight[1] * attack_rate, 1 - attack_rate]
    )
    best_constant_loss = -(
        weighted_priors * np.log(weighted_priors / weighted_priors.sum())
    ).sum()
    assert history.tabular_validation_loss.min() < 0.8 * best_constant_loss

    for row in (
        weighted_log_loss(spark, sample_dir, str(tmp_path / "v0001"))
        .where("split_name != 'test'")
        .collect()
    ):
        assert row.loss == pytest.approx(
            history.loc[18, f"{row.head}_{row.split_name}_loss"]
        )


def test_training_loss_is_independent_of_validation_rows_and_row_order(spark, tmp_path):
    rows = made_up.make_edge_case_tables()["training_rows"]
    reassigned_rows = [
        (row_id, split.replace("test", "validation"), *rest)
        for row_id, split, *rest in reversed(rows)
    ]
    without_validation, with_validation = (
        detector_loss_history(
            spark,
            write_tables(tmp_path / name, training_rows=table),
            None,
            TrainOptions(epochs=3),
        )
        .toPandas()
        .sort_values("epoch")
        for name, table in (("without", rows), ("with", reassigned_rows))
    )
    assert np.allclose(
        without_validation[list(LOSSES[:2])],
        with_validation[list(LOSSES[:2])],
        rtol=1e-12,
    )
    assert (without_validation.tabular_validation_loss == 0).all() and (
        with_validation.tabular_validation_loss > 0
    ).all()


def test_shard_cache_eviction_does_not_change_loss(spark, awkward_dir, monkeypatch):
    options = TrainOptions(epochs=2)
    run_epoch = Shards.run_epoch

    def clear_cache_and_run_epoch(shards, *args):
        spark.catalog.clearCache()
        return run_epoch(shards, *args)

    expected = detector_loss_history(spark, awkward_dir, options=options).collect()
    monkeypatch.setattr(Shards, "run_epoch", clear_cache_and_run_epoch)
    assert (
        detector_loss_history(spark, awkward_dir, options=options).collect() == expected
    )


def test_arrow_batch_size_does_not_change_loss(spark, sample_dir):
    expected = detector_loss_history(
        spark, sample_dir, options=TrainOptions(epochs=1)
    ).collect()
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"):
        assert (
            detector_loss_history(
                spark, sample_dir, options=TrainOptions(epochs=1)
            ).collect()
            == expected
        )


def test_configured_shard_count_is_used_regardless_of_row_count(spark):
    for row_count in (10, 10**9):
        with sharded(
            spark.range(10).selectExpr("id", "id AS x"),
            row_count,
            ["id"],
            [],
            TrainOptions(shards=5),
        ) as shards:
            assert shards.count == shards.examples.rdd.getNumPartitions() == 5


def test_tree_aggregation_does_not_change_loss(spark, monkeypatch):
    def compute_loss_history():
        return detector_loss_history(
            spark, sample_data_dir("sf0.1"), options=TrainOptions(epochs=1)
        ).toPandas()

    expected = compute_loss_history()
    monkeypatch.setattr("flowsieve.operators.folding.FAN_IN", 2)
    assert np.allclose(compute_loss_history(), expected)


def test_compare_balance_strategies(spark, sample_dir, prepared):
    sizes = prepared.query("split_name == 'train'").label_id.value_counts()
    result = (
        compare_balance_strategies(spark, sample_dir).toPandas().set_index("strategy")
    )
    expected = {
        "none": sizes.sum(),
        "undersample": sizes.min() * len(sizes),
        "oversample": sizes.max() * len(sizes),
    }
    assert result.train_rows.to_dict() == expected
    assert set(result.test_rows) == {(prepared.split_name == "test").sum()}
    assert result.roc_auc["none"] >= 0.9 and result.roc_auc["oversample"] >= 0.8


def test_network_scores_match_reference_forward_pass(spark, sample_dir, prepared):
    values = np.stack(prepared.features).astype(float)
    for layer_no, units in (
        read_pandas_table(sample_dir, "network_units")
        .sort_values("unit_no")
        .groupby("layer_no")
    ):
        values = values @ np.stack(units.weights).T + units.bias.to_numpy()
        if layer_no < 3:
            normalized = (values - values.mean(axis=1, keepdims=True)) / np.sqrt(
                values.var(axis=1, keepdims=True) + 1e-5
            )
            pre_activation = (
                normalized * units.norm_gain.to_numpy() + units.norm_offset.to_numpy()
            )
            values = (
                pre_activation
                * (1 + np.vectorize(math.erf)(pre_activation / math.sqrt(2)))
                / 2
            )
    scores = score_with_network(spark, sample_dir).toPandas().sort_values("row_id")
    assert np.allclose(
        scores.attack_probability, 1 / (1 + np.exp(-values[:, 0])), rtol=1e-9, atol=0
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    layer_sizes = (3, 5, 4, 2)
    parameters = rng.normal(size=len(Network.initial(layer_sizes, rng).parameters))
    inputs = rng.normal(size=(6, 3))
    output_grads = rng.normal(size=(6, 2))

    def compute_loss(perturbed_parameters):
        return (
            Network(layer_sizes, perturbed_parameters).run(inputs)[0] * output_grads
        ).sum()

    steps = np.eye(len(parameters)) * 1e-5
    expected = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-5
        for step in steps
    ]
    assert Network(layer_sizes, parameters).run(inputs)[1](output_grads)[
        0
    ] == pytest.approx(expected, rel=1e-4, abs=1e-4)


def test_extreme_flows_score_0_or_1(spark, model_dir, tmp_path):
    extreme_flows = [
        made_up.flow(
            1, flow_duration=1.7e308, destination_port=-1.7e308, syn_flag_count=1.7e308
        )
    ]
    row = score_raw_flows(
        spark, write_tables(tmp_path, flows=extreme_flows), model_dir=model_dir
    ).first()
    assert row.scorable and {row.baseline_probability, row.robust_probability} <= {
        0.0,
        1.0,
    }
