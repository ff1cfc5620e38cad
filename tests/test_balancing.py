"""Tests for nearest neighbor search, checked against brute force, and the oversampling that uses it."""

from collections import Counter
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from flowsieve.frames import create_local_dataframe
from flowsieve.functions.distances import find_nearest_neighbors
from flowsieve.operators.neighbours import nearest_neighbours
from flowsieve.operators.pivots import exact_search
from flowsieve.operators.projection_trees import forest_search
from flowsieve.plans.sampling import oversample_classes, rebalance_binary_train
from tests.support import assert_same_rows, read_pandas_table, write_tables


@pytest.mark.parametrize(("tile_rows", "broadcast_bytes"), [(64, 0), (100_000, 10**6)])
def test_neighbors_match_brute_force(spark, monkeypatch, tile_rows, broadcast_bytes):
    monkeypatch.setattr("flowsieve.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(1)
    groups = {
        0: np.vstack(
            [rng.normal(size=(900, 4)), np.ones((600, 4)), np.full((1, 4), 1e6)]
        ),
        1: rng.integers(0, 4, (700, 4)),
        2: 1e4 + rng.normal(size=(300, 4)) / 100,
        7: rng.normal(size=(3, 4)),
        9: np.zeros((1, 4)),
    }
    vectors = np.vstack(list(groups.values())).astype(np.float32)
    group_ids = np.repeat(list(groups), [len(points) for points in groups.values()])
    ids = rng.permutation(len(vectors))
    df = create_local_dataframe(
        spark,
        zip(ids, group_ids, vectors, strict=True),
        "row_id long, kind long, features array<float>",
    )

    expected = []
    for row in np.flatnonzero(ids % 7 > 0):
        candidates = np.flatnonzero((group_ids == group_ids[row]) & (ids != ids[row]))
        distances = np.linalg.norm(
            vectors[candidates].astype(float) - vectors[row], axis=1
        )
        nearest = sorted(zip(distances, ids[candidates], strict=True))[:5]
        expected += [
            (ids[row], rank, group_ids[row], neighbor_id, distance)
            for rank, (distance, neighbor_id) in enumerate(nearest, 1)
        ]
    actual_df = nearest_neighbours(
        df,
        "kind",
        partial(exact_search, tile_rows=tile_rows),
        wanted=col("row_id") % 7 > 0,
    )
    assert_same_rows(
        actual_df, create_local_dataframe(spark, expected, actual_df.schema)
    )


def fifth_neighbor_distances(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the distance from each vector at ``indices`` to its fifth nearest neighbor, excluding itself."""
    return np.array(
        [
            np.partition(np.linalg.norm(vectors - vectors[i], axis=1), 5)[5]
            for i in indices
        ]
    )


def test_forest_search_reaches_target_recall_over_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr("flowsieve.operators.projection_trees._MOST_BRANCHES", 4)
    monkeypatch.setattr("flowsieve.operators.projection_trees._LANE_ROWS", 5000)
    vectors = (
        np.random.default_rng(3)
        .normal(size=(12_000, 12))
        .astype(np.float32)
        .astype(float)
    )
    df = create_local_dataframe(
        spark, enumerate(vectors), "row_id long, features array<float>"
    ).withColumn("kind", lit(0))
    neighbors = nearest_neighbours(
        df, "kind", partial(forest_search, leaf_rows=1500)
    ).toPandas()
    assert (
        len(neighbors)
        == len(neighbors.drop_duplicates(["row_id", "neighbour_row_id"]))
        == 5 * len(vectors)
    )
    subset = neighbors[neighbors.row_id < 2000]
    assert (
        0.93
        < (
            subset.distance
            <= fifth_neighbor_distances(vectors, range(2000))[subset.row_id] + 1e-9
        ).mean()
        < 1
    )


@pytest.mark.parametrize(
    ("job", "benign", "base"),
    [
        (oversample_classes, 101_500, "base_row_id"),
        (rebalance_binary_train, 203_000, "row_id"),
    ],
)
def test_oversampling_large_class_has_high_neighbor_recall(
    spark, tmp_path, job, benign, base
):
    attacks = 101_000
    vectors = (
        np.random.default_rng(4).normal(size=(attacks + benign, 8)).astype(np.float32)
    )
    is_attack = (np.arange(len(vectors)) < attacks).astype(np.int32)
    columns = {
        "split_name": "train",
        "label_id": is_attack.astype(int),
        "label_binary": is_attack,
    }
    rows = pd.DataFrame(
        {"row_id": range(len(vectors)), **columns, "features": list(vectors)}
    )
    rows.to_parquet(tmp_path / "training_rows.parquet")
    synthetic = job(spark, str(tmp_path)).where("gap IS NOT NULL").toPandas()
    distances = np.linalg.norm(
        vectors[synthetic[base]] - vectors[synthetic.neighbour_row_id], axis=1
    )
    assert (
        len(synthetic) == 500
        and (
            distances
            <= fifth_neighbor_distances(vectors[:attacks], synthetic[base]) + 1e-6
        ).mean()
        >= 0.9
    )


def assert_interpolated(
    synthetic: pd.DataFrame, base_column: str, real: pd.DataFrame
) -> None:
    """Assert that each row interpolates between its base and one of the base's five nearest neighbors in ``real``."""
    vectors = real.set_index("row_id").features.map(lambda vector: vector.astype(float))
    base, neighbor = (
        np.stack(vectors[synthetic[name].astype(int)])
        for name in (base_column, "neighbour_row_id")
    )
    gap = synthetic.gap.to_numpy()[:, None]
    assert np.array_equal(
        np.stack(synthetic.features),
        (base + gap * (neighbor - base)).astype(np.float32),
    )
    distances = np.sort(
        np.linalg.norm(base[:, None] - np.stack(vectors), axis=2), axis=1
    )
    assert (
        np.linalg.norm(neighbor - base, axis=1) <= distances[:, :6].max(axis=1) + 1e-9
    ).all()
    assert (
        (synthetic[base_column] == synthetic.neighbour_row_id) == (len(real) == 1)
    ).all()


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_oversample_classes(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    train = read_pandas_table(data_dir, "training_rows").query("split_name == 'train'")
    majority_count = train.label_id.value_counts().max()
    result = oversample_classes(spark, data_dir, str(tmp_path)).toPandas()
    for label_id, real in train.groupby("label_id"):
        synthetic = result[result.label_id == label_id]
        assert sorted(synthetic.sample_no) == list(
            range(1, majority_count - len(real) + 1)
        )
        if len(synthetic):
            assert_interpolated(synthetic, "base_row_id", real)
            assert synthetic.base_row_id.nunique() == min(len(synthetic), len(real))
    assert abs(result.gap.mean() - 0.5) < 1.5 / np.sqrt(len(result))
    assert set(
        read_pandas_table(tmp_path / "v0001", "balanced_train").label_id.value_counts()
    ) == {majority_count}


def test_oversamples_tiny_class_to_majority_size(spark, tmp_path):
    rows = [(n, "train", int(n < 2), int(n < 2), [float(n)]) for n in range(5002)]
    result = oversample_classes(
        spark, write_tables(tmp_path, training_rows=rows)
    ).toPandas()
    assert sorted(result.sample_no) == list(range(1, 4999))


@pytest.mark.parametrize(
    ("benign", "attacks", "expected"),
    [
        (101, 12, {"attack": 12, "synthetic": 38, "benign": 62}),
        (10, 20, {"attack": 20, "benign": 10}),
        (30, 1, {"attack": 1, "benign": 1}),
        (30, 0, {}),
    ],
)
def test_rebalance_binary_train(spark, tmp_path, benign, attacks, expected):
    vectors = np.random.default_rng(2).normal(size=(benign + attacks, 3))
    rows = [
        (3 * n, "train", n % 2 if n < attacks else 2, int(n < attacks), vector)
        for n, vector in enumerate(vectors)
    ]
    data_dir = write_tables(
        tmp_path, training_rows=[*rows, (1, "test", 0, 1, vectors[0])]
    )
    result = rebalance_binary_train(spark, data_dir).toPandas()
    assert Counter(result.origin) == expected and 1 not in set(result.row_id)
    for origin, group in result.groupby("origin"):
        assert sorted(group.item_no) == list(range(1, len(group) + 1))
        assert set(group.label_binary) == {int(origin != "benign")}
        if origin == "synthetic":
            real = read_pandas_table(data_dir, "training_rows").query(
                "split_name == 'train' and label_binary == 1"
            )
            assert_interpolated(group, "row_id", real)
        else:
            assert group.row_id.is_unique and group.gap.isna().all()


@pytest.mark.parametrize("size", [3, 100, 1501])
def test_candidate_pruning_limits_ranked_distances_and_preserves_neighbors(
    monkeypatch, size
):
    points = np.random.default_rng(size).integers(0, 9, (size, 3)).astype(float)
    ids = np.arange(size)
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(distances, np.inf)
    expected = np.argsort(distances, axis=1, kind="stable")[:, : min(5, size - 1)]
    original_partition = np.partition

    def partition_with_width_check(values, *args, **kwargs):
        assert values.shape[1] < 500
        return original_partition(values, *args, **kwargs)

    monkeypatch.setattr(np, "partition", partition_with_width_check)
    assert np.array_equal(
        find_nearest_neighbors(
            points, ids, points, ids, 5, np.full(size, np.inf)
        ).point,
        expected.ravel(),
    )
