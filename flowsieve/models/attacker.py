"""An attacker that generates samples of each attack class and adapts to a detector over feedback rounds.

Each class is modeled by the mean and standard deviation of its features, clipped to [-1, 1], the range of
synthetic attacks. Fitting is a single aggregation, and each sample is derived deterministically from its number.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    greatest,
    least,
    lit,
    stddev_pop,
    when,
)

from flowsieve.frames import collect_bounded, create_local_dataframe
from flowsieve.functions.arrays import collect_in_order, with_pushdown_barrier
from flowsieve.functions.draws import seeded_hash, standard_normal_rows
from flowsieve.functions.matrices import to_list_array
from flowsieve.models.heads import Head
from flowsieve.models.stealth import INITIAL_WEIGHT
from flowsieve.operators.centroids import BENIGN_ERROR_WEIGHT, CLASS_ERROR_WEIGHT
from flowsieve.operators.sampling import sample_labels
from flowsieve.operators.statistics import explode_features
from flowsieve.settings import MAX_MODEL_ROWS
from flowsieve.sources.tables import resolve_table_path

# Prevents identical samples for a class with a single row or constant features.
_MIN_DEVIATION = 0.02
# Out-of-range values are reflected inward by at most this much, to avoid ties at the clipping boundary.
_REBOUND = 0.05
# Far finer than sample precision, yet coarse enough to mask floating-point differences from summation order.
_DECIMALS = 9
_STEP_SIZE = 4.0
_SCHEMA = (
    "label_id bigint, class_rows bigint, centroid array<double>, mean array<double>, "
    "deviation array<double>, benign_centroid array<double>, stealth_weight double"
)


@dataclass(frozen=True)
class Attacker:
    """A Gaussian attack model with one matrix row per attack class, ordered by label id.

    ``mean`` is initialized to ``centroid`` and updated to evade the detector.
    """

    class_rows: Mapping[int, int]
    centroid: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray
    benign_centroid: np.ndarray | None
    stealth_weight: float = INITIAL_WEIGHT

    @classmethod
    def learn(cls, train: DataFrame) -> "Attacker":
        """Fit per-class feature statistics on ``train``. Raises ``ValueError`` if it has no attack rows."""
        clipped = least(greatest("value", lit(-1.0)), lit(1.0))
        attack_class = when(col("label_binary") == 1, col("label_id"))
        stats_df = (
            explode_features(train.withColumn("label_id", attack_class), "label_id")
            .groupBy("label_id", "position")
            .agg(
                F.count("*").alias("rows"),
                avg(clipped).alias("mean"),
                stddev_pop(clipped).alias("deviation"),
            )
            .groupBy("label_id")
            .agg(
                F.max("rows").alias("rows"),
                *[
                    collect_in_order(F.round(name, _DECIMALS), "position").alias(name)
                    for name in ("mean", "deviation")
                ],
            )
        )
        class_stats = collect_bounded(stats_df, MAX_MODEL_ROWS, "classes")
        attack_stats = sorted(row for row in class_stats if row.label_id is not None)
        if not attack_stats:
            raise ValueError("The train split holds no attack row to learn from.")
        centroid = np.array([row.mean for row in attack_stats])
        stddev = np.maximum([row.deviation for row in attack_stats], _MIN_DEVIATION)
        benign_centroid = next(
            (np.array(row.mean) for row in class_stats if row.label_id is None), None
        )
        return cls(
            {row.label_id: row.rows for row in attack_stats},
            centroid,
            centroid,
            stddev,
            benign_centroid,
        )

    def sample(
        self,
        spark: SparkSession,
        count: int,
        seed: int,
        purpose: str,
        class_weights: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Generate ``count`` synthetic attacks as (sample_no, label_id, label_binary, features).

        Classes are sampled in proportion to ``class_weights``, which defaults to the training class counts.
        Unseen classes use the weighted average of the known attack classes.
        """

        @arrow_udf("array<float>")
        def generate(labels: pa.Array, seeds: pa.Array) -> pa.Array:
            return to_list_array(
                self._imitate(labels.to_numpy(), seeds.to_numpy()).astype(np.float32)
            )

        return sample_labels(
            spark, class_weights or self.class_rows, count, seed, purpose
        ).select(
            col("draw_no").alias("sample_no"),
            "label_id",
            lit(1).alias("label_binary"),
            with_pushdown_barrier(
                generate("label_id", seeded_hash(seed, purpose, "draw_no"))
            ).alias("features"),
        )

    def adapted_to(self, detector: Head, samples: DataFrame) -> "Attacker":
        """Return the attacker after one gradient step on stealth weight * attack probability + drift penalties.

        ``samples`` come from the current attacker and are used to estimate each class's mean sigmoid derivative.
        """
        prob = col("attack_probability")
        scored = samples.select(
            "label_id", detector.probability("features").alias("attack_probability")
        )
        sensitivity_df = scored.groupBy("label_id").agg(
            F.round(avg(prob * (1 - prob)), _DECIMALS)
        )
        sensitivity_by_class = dict(
            collect_bounded(sensitivity_df, MAX_MODEL_ROWS, "classes")
        )
        detector_grad = detector.slopes(self.mean)
        clipped_grad = detector_grad / np.maximum(
            1.0, np.linalg.norm(detector_grad, axis=1, keepdims=True)
        )
        evasion_grad = clipped_grad * [
            [sensitivity_by_class.get(label_id, 0.0)] for label_id in self.class_rows
        ]
        drift_grad = sum(
            weight * 2 * offset / offset.shape[1] for weight, offset in self._offsets()
        )
        updated_mean = self.mean - _STEP_SIZE * (
            self.stealth_weight * evasion_grad + drift_grad
        )
        return replace(self, mean=np.clip(updated_mean, -1.0, 1.0))

    def loss(self, mean_probability: float) -> float:
        """Compute the objective that ``adapted_to`` minimizes."""
        drift_penalty = sum(
            weight * np.square(offset).mean() for weight, offset in self._offsets()
        )
        return float(self.stealth_weight * mean_probability + drift_penalty)

    def to_frames(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return the checkpoint tables, keyed by name. ``attacker`` has one row per class."""
        per_class = zip(
            self.class_rows.items(),
            self.centroid,
            self.mean,
            self.deviation,
            strict=True,
        )
        rows = [
            (*entry, *vectors, self.benign_centroid, self.stealth_weight)
            for entry, *vectors in per_class
        ]
        return {"attacker": create_local_dataframe(spark, rows, _SCHEMA)}

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Attacker":
        """Load an attacker from the checkpoint in ``model_dir``."""
        table = spark.read.parquet(resolve_table_path(spark, model_dir, "attacker"))
        rows = sorted(collect_bounded(table, MAX_MODEL_ROWS, "classes"))
        matrices = [
            np.array([row[name] for row in rows])
            for name in ("centroid", "mean", "deviation")
        ]
        benign_centroid = rows[0].benign_centroid and np.array(rows[0].benign_centroid)
        return cls(
            {row.label_id: row.class_rows for row in rows},
            *matrices,
            benign_centroid,
            rows[0].stealth_weight,
        )

    def _imitate(self, labels: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        z_scores = self._variation(labels, seeds)
        values = (
            self._of_classes(self.mean, labels)
            + self._of_classes(self.deviation, labels) * z_scores
        )
        clipped = values.clip(-1.0, 1.0)
        return clipped - _REBOUND * np.tanh(values - clipped)

    def _variation(self, labels: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Generate each sample's offset from its class mean, in standard deviations."""
        return standard_normal_rows(seeds, self.mean.shape[1])

    def _of_classes(self, matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Look up each label's row in ``matrix``. Unknown labels get the average row, weighted by class size."""
        label_ids, class_sizes = zip(*self.class_rows.items(), strict=True)
        indices = np.where(
            np.isin(labels, label_ids), np.searchsorted(label_ids, labels), -1
        )
        return np.vstack([matrix, np.average(matrix, axis=0, weights=class_sizes)])[
            indices
        ]

    def _offsets(self) -> list[tuple[float, np.ndarray]]:
        weighted_targets = [
            (CLASS_ERROR_WEIGHT, self.centroid),
            (BENIGN_ERROR_WEIGHT, self.benign_centroid),
        ]
        return [
            (weight, self.mean - target)
            for weight, target in weighted_targets
            if target is not None
        ]
