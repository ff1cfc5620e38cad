"""Tests for per-shard memory usage during an epoch and for bit-exact optimizations. All data is synthetic."""

import tracemalloc

import numpy as np

from flowsieve.frames import create_local_dataframe
from flowsieve.functions.matrices import pack_vectors, unpack_vectors
from flowsieve.models import network
from flowsieve.models.detector_training import _HeadTrainer
from flowsieve.operators.census import ExampleCounts


def test_loss_computation_does_not_retain_hidden_activations_for_full_chunk():
    rng = np.random.default_rng(1)
    trainer = _HeadTrainer("ends_window", (66, 132, 66, 10), ExampleCounts(3, {1: 1}))
    model = network.Network.initial(trainer.sizes, rng)
    rows = rng.random((8192, 66), np.float32)
    window_ends = np.arange(9, len(rows))
    tracemalloc.start()
    try:
        trainer.cost(model, rows, window_ends, window_ends % 2)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 3 * rows.nbytes


def test_activation_extrapolates_from_nearest_grid_point():
    half_steps = np.arange(-10, 10, 1 / 512, dtype=np.float32)
    values = np.concatenate(
        [half_steps, np.nextafter(half_steps, 99), np.nextafter(half_steps, -99)]
    )
    index = np.rint((values.clip(-9, 9) + 9) * 256).astype(int)
    point, cdf, density = np.float32(
        [network._GRID, network._GRID_CDF, network._GRID_DENSITY]
    )[:, index]
    assert np.array_equal(
        network._normal_cdf_and_pdf(values),
        [cdf + density * (values.clip(-9, 9) - point), density],
    )


def test_packed_vectors_round_trip_exactly(spark):
    vectors = np.random.default_rng(1).normal(size=(50, 7)).astype(np.float32)
    df = create_local_dataframe(
        spark, [(vector,) for vector in vectors], "features array<float>"
    )
    packed = df.select(pack_vectors("features")).toArrow()[0].combine_chunks()
    assert np.array_equal(unpack_vectors(packed), vectors)
    assert np.array_equal(unpack_vectors(packed[13:40]), vectors[13:40])
