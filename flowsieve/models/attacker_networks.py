"""A neural attacker: a conditional GAN (Mirza and Osindero, 2014), trained epoch by epoch on Spark.

A single aggregation computes per-class means and standard deviations, and both networks use standardized features.
They only need to learn how features covary within a class, so even small training sets produce usable samples.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowsieve.frames import create_local_dataframe
from flowsieve.functions.draws import standard_normal_rows
from flowsieve.functions.matrices import to_matrix
from flowsieve.models.attacker import Attacker
from flowsieve.models.epochs import Learner, log_loss, mini_batches, sharded
from flowsieve.models.network import Network
from flowsieve.models.saved import load_network
from flowsieve.operators.centroids import CLASS_ERROR_WEIGHT
from flowsieve.settings import NETWORK, TrainOptions
from flowsieve.sources.tables import resolve_table_path
from flowsieve.storage import exists

_MOMENTUM = 0.5
_GENERATOR_UNITS = (128, 128)
_DISCRIMINATOR_UNITS = (128, 64)
_LOG_SCHEMA = (
    "epoch int, attack_rows bigint, generator_loss double, discriminator_loss double, "
    "centroid_error double, fooled_share double"
)


@dataclass(frozen=True, kw_only=True)
class NetworkAttacker(Attacker):
    """An attacker that uses a trained ``generator`` to produce each sample's offset from its class mean."""

    generator: Network
    discriminator: Network

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "NetworkAttacker":
        """Load an attacker and its networks from the checkpoint in ``model_dir``."""
        networks = {
            name: load_network(spark, model_dir, name)
            for name in ("generator", "discriminator")
        }
        return cls(**vars(Attacker.load(spark, model_dir)), **networks)

    def to_frames(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return the checkpoint tables, keyed by name."""
        networks = {"generator": self.generator, "discriminator": self.discriminator}
        return Attacker.to_frames(self, spark) | {
            name: network.to_frame(spark) for name, network in networks.items()
        }

    @property
    def noise_size(self) -> int:
        """The dimension of the generator's latent noise vector."""
        return self.generator.sizes[0] - len(self.class_rows)

    def duel(
        self,
        learners: list[Learner],
        learning_rate: float,
        real: np.ndarray,
        labels: np.ndarray,
        noise: np.ndarray,
    ) -> np.ndarray:
        """Run one training step for the discriminator, then one for the generator.

        Returns the generator loss, discriminator loss, centroid error and fraction of fakes classified as real.
        """
        (gen_learner, disc_learner), (batch_size, n_features) = learners, real.shape
        one_hot = self._one_hot(labels)
        stddev = self._of_classes(self.deviation, labels)
        real_scaled = (
            (real - self._of_classes(self.centroid, labels)) / stddev
        ).astype(np.float32)
        fake, gen_backward = self.generator.run(np.hstack([noise, one_hot]))

        targets = np.repeat([1, 0], batch_size)[:, None]
        logits, disc_backward = self.discriminator.run(
            np.block([[real_scaled, one_hot], [fake, one_hot]])
        )
        disc_loss, logit_grad = log_loss(logits, targets)
        disc_learner.step(
            disc_backward(logit_grad / len(targets))[0], learning_rate, batch_size
        )

        logits, disc_backward = self.discriminator.run(np.hstack([fake, one_hot]))
        gen_loss, logit_grad = log_loss(logits, targets[:batch_size])
        penalty_grad = CLASS_ERROR_WEIGHT * 2 * np.square(stddev) * fake / fake.size
        gen_learner.step(
            gen_backward(
                disc_backward(logit_grad / batch_size)[1][:, :n_features] + penalty_grad
            )[0],
            learning_rate,
            batch_size,
        )

        centroid_mse = np.square(stddev * fake).mean()
        fool_rate = (logits >= 0).mean()
        return np.array(
            [
                gen_loss.mean() + CLASS_ERROR_WEIGHT * centroid_mse,
                disc_loss.mean(),
                centroid_mse,
                fool_rate,
            ]
        )

    def _variation(self, labels: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return self.generator.run(
            np.hstack(
                [standard_normal_rows(seeds, self.noise_size), self._one_hot(labels)]
            )
        )[0]

    def _one_hot(self, labels: np.ndarray) -> np.ndarray:
        return (labels[:, None] == list(self.class_rows)).astype(np.float32)


def train_network_attacker(
    train: DataFrame, options: TrainOptions
) -> tuple[NetworkAttacker, DataFrame]:
    """Train the GAN on the attack rows of ``train``. Returns the attacker and its per-epoch training log."""
    base_attacker = Attacker.learn(train)
    n_classes, n_features = base_attacker.centroid.shape
    layer_sizes = [
        (options.noise_size + n_classes, *_GENERATOR_UNITS, n_features),
        (n_features + n_classes, *_DISCRIMINATOR_UNITS, 1),
    ]

    def build_attacker(learners: list[Learner]) -> NetworkAttacker:
        generator, discriminator = map(
            Network, layer_sizes, [learner.parameters for learner in learners]
        )
        return NetworkAttacker(
            **vars(base_attacker), generator=generator, discriminator=discriminator
        )

    def train_shard(
        batches: Iterator[pa.RecordBatch],
        learners: list[Learner],
        rng: np.random.Generator,
    ) -> np.ndarray:
        train_step = partial(
            build_attacker(learners).duel, learners, options.attacker_learning_rate
        )
        totals = np.zeros(4)
        for batch in batches:
            real = to_matrix(batch["features"], np.float32).clip(-1, 1)
            labels = batch["label_id"].to_numpy()
            for indices in mini_batches(np.arange(len(real)), options.batch_size, rng):
                noise = rng.standard_normal(
                    (len(indices), options.noise_size), np.float32
                )
                totals += len(indices) * train_step(
                    real[indices], labels[indices], noise
                )
        return totals

    init_rng = np.random.default_rng(options.seed)
    learners = [
        Learner(Network.initial(sizes, init_rng).parameters, _MOMENTUM)
        for sizes in layer_sizes
    ]
    attacks = train.filter(col("label_binary") == 1).select(
        "row_id", "label_id", "features"
    )
    n_attacks = sum(base_attacker.class_rows.values())
    history = []
    with sharded(attacks, n_attacks, ["row_id"], [], options) as shards:
        for epoch in range(1, options.attacker_epochs + 1):
            learners, totals = shards.run_epoch(epoch, learners, train_shard)
            history.append((epoch, n_attacks, *(totals / n_attacks)))
    return build_attacker(learners), create_local_dataframe(
        train.sparkSession, history, _LOG_SCHEMA
    )


def train_attacker(train: DataFrame, options: TrainOptions) -> Attacker:
    """Train the attacker type selected by ``options.attacker``."""
    return (
        train_network_attacker(train, options)[0]
        if options.attacker == NETWORK
        else Attacker.learn(train)
    )


def load_attacker(spark: SparkSession, model_dir: str) -> Attacker:
    """Load an attacker from ``model_dir``, inferring its type from the checkpoint tables."""
    attacker_cls = (
        NetworkAttacker
        if exists(spark, resolve_table_path(spark, model_dir, "generator"))
        else Attacker
    )
    return attacker_cls.load(spark, model_dir)
