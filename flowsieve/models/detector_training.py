"""Epoch-based training of row and window detectors, with loss history.

Windows are never materialized: each task reads them in place from consecutive rows of a series.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowsieve.frames import create_local_dataframe
from flowsieve.functions.matrices import pack_vectors, unpack_vectors
from flowsieve.models.detectors import Detector
from flowsieve.models.epochs import Learner, log_loss, mini_batches, sharded
from flowsieve.models.examples import EXAMPLE_FLAGS
from flowsieve.models.heads import Head, LinearHead, NetworkHead
from flowsieve.models.network import Network
from flowsieve.operators.census import ExampleCounts
from flowsieve.operators.windows import assign_overlapping_chunks
from flowsieve.schema import HEADS, SEQUENCE, TABULAR, TRAIN, VALIDATION
from flowsieve.settings import NETWORK, TrainOptions

_SEGMENT_ROWS = 128
_FIRST_LINEAR_RATE = 0.04
_FIRST_NETWORK_RATE = 0.004
# Ridge (L2) penalty strength as an equivalent number of examples, so its effect shrinks as the data grows.
_PRIOR_EXAMPLES = 1.0
# A window takes its last row's label, so terms for earlier rows are scaled to start smaller and learn more slowly.
_CONTEXT_SCALE = 0.1
# Consecutive windows share most of their rows, so mini-batches sample them in short contiguous runs.
_WINDOWS_PER_RUN = 8


@dataclass(frozen=True)
class Training:
    """A training result: ``heads`` keyed by name, and ``losses`` by epoch, split (train, validation) and head."""

    heads: Mapping[str, Head]
    attack_weight: float
    losses: np.ndarray

    @property
    def detector(self) -> Detector:
        """The detector that combines the tabular and sequence heads."""
        return Detector(self.heads[TABULAR], self.heads[SEQUENCE])

    def history(self, spark: SparkSession) -> DataFrame:
        """Return one row per epoch, with the attack weight and each head's train and validation loss."""
        rows = [
            (epoch, self.attack_weight, *losses.ravel())
            for epoch, losses in enumerate(self.losses, start=1)
        ]
        columns = [
            f"{head}_{split}_loss double"
            for split in (TRAIN, VALIDATION)
            for head in self.heads
        ]
        return create_local_dataframe(
            spark, rows, ", ".join(["epoch int", "attack_weight double", *columns])
        )


def train_heads(
    examples: DataFrame,
    train_counts: ExampleCounts,
    n_features: int,
    options: TrainOptions,
    heads: Sequence[str] = HEADS,
) -> Training:
    """Train ``heads`` on every series except ``validation``, which is used only for evaluation.

    ``train_counts`` provides the attack class weight.
    """
    if not train_counts.total:
        raise ValueError("The train split holds no row to learn from.")
    hidden_sizes = (
        (max(64, 2 * n_features), max(32, n_features))
        if options.detector == NETWORK
        else ()
    )
    lengths = {TABULAR: 1, SEQUENCE: options.window.length}
    trainers = [
        _HeadTrainer(
            EXAMPLE_FLAGS[head],
            (n_features, *hidden_sizes, lengths[head]),
            train_counts,
        )
        for head in heads
    ]
    chunks = assign_overlapping_chunks(
        examples, max(trainer.length for trainer in trainers), _SEGMENT_ROWS
    ).select(
        "series",
        "stretch",
        "row_no",
        pack_vectors("features").alias("features"),
        "label_binary",
        (col("series") == VALIDATION).alias("held_out"),
        *[
            (col(trainer.flag) & ~col("borrowed")).alias(trainer.flag)
            for trainer in trainers
        ],
    )
    init_rng = np.random.default_rng(options.seed)
    losses = []
    learners = [
        Learner(Network.initial(trainer.sizes, init_rng).parameters)
        for trainer in trainers
    ]
    initial_lr = options.learning_rate or (
        _FIRST_NETWORK_RATE if hidden_sizes else _FIRST_LINEAR_RATE
    )
    with sharded(
        chunks,
        train_counts.total,
        ["series", "stretch"],
        ["row_no"],
        options,
        "held_out",
    ) as shards:
        # Each pass evaluates its starting model while training, so one extra pass evaluates the final model.
        for epoch in range(options.epochs + 1):
            train_shard = partial(
                _train_on_shard,
                trainers,
                initial_lr * (1 - epoch / options.epochs),
                options.batch_size,
            )
            learners, (total_loss, n_examples) = shards.run_epoch(
                epoch, learners, train_shard
            )
            losses.append(total_loss / np.maximum(n_examples, 1))
    trained_heads = [
        trainer.head(learner.parameters)
        for trainer, learner in zip(trainers, learners, strict=True)
    ]
    return Training(
        dict(zip(heads, trained_heads, strict=True)),
        train_counts.attack_weight,
        np.array(losses[1:]),
    )


@dataclass(frozen=True)
class _HeadTrainer:
    """Trains one head on the examples marked by ``flag``. A linear head is a network with no hidden layers."""

    flag: str
    sizes: tuple[int, ...]
    train: ExampleCounts

    @property
    def length(self) -> int:
        return self.sizes[-1]

    @cached_property
    def step_scales(self) -> np.ndarray:
        return np.append(np.full(self.length - 1, _CONTEXT_SCALE), 1.0)

    def head(self, parameters: np.ndarray) -> Head:
        network = Network(self.sizes, parameters.astype(float))
        *hidden_layers, output_layer = network.layers
        output_layer.weights[:] *= self.step_scales[:, None]
        output_layer.bias[:] *= self.step_scales
        return (
            NetworkHead(network)
            if hidden_layers
            else LinearHead(float(output_layer.bias.sum()), output_layer.weights)
        )

    def cost(
        self,
        network: Network,
        rows: np.ndarray,
        end_indices: np.ndarray,
        labels: np.ndarray,
    ) -> float:
        """Compute the total loss of the examples that end at ``end_indices``."""
        inputs, term_indices = self._inputs(rows, end_indices)
        logits = network.outputs(inputs).take(term_indices) @ self.step_scales
        return log_loss(logits, labels, self.train.attack_weight)[0].sum()

    def gradient(
        self,
        network: Network,
        rows: np.ndarray,
        end_indices: np.ndarray,
        labels: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the mean loss plus the ridge penalty."""
        inputs, term_indices = self._inputs(rows, end_indices)
        terms, backward = network.run(inputs)
        _, logit_grad = log_loss(
            terms.take(term_indices) @ self.step_scales,
            labels,
            self.train.attack_weight,
        )
        term_grad = np.zeros(terms.shape, terms.dtype)
        term_grad.put(
            term_indices, (logit_grad / len(end_indices))[:, None] * self.step_scales
        )
        gradient, _ = backward(term_grad, to_inputs=False)
        gradient += network.parameters * (_PRIOR_EXAMPLES / self.train.total)
        return gradient

    def _inputs(
        self, rows: np.ndarray, end_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the input rows, deduplicated by position, and each example's indices into the flattened outputs."""
        steps = np.arange(self.length)
        window_indices = end_indices[:, None] + (steps - steps[-1])
        is_used = np.zeros(len(rows), bool)
        output_offsets = np.empty(len(rows), np.intp)
        is_used[window_indices] = True
        (used_indices,) = is_used.nonzero()
        output_offsets[used_indices] = np.arange(
            0, len(used_indices) * self.length, self.length
        )
        return rows.take(used_indices, axis=0), output_offsets[window_indices] + steps


def _train_on_shard(
    fits: list[_HeadTrainer],
    rate: float,
    batch_size: int,
    batches: Iterator[pa.RecordBatch],
    learners: list[Learner],
    generator: np.random.Generator,
) -> np.ndarray:
    """Train on one shard. Returns the initial model's (total loss, count) by split (train, validation) and head."""
    networks = [
        Network(trainer.sizes, learner.parameters)
        for trainer, learner in zip(fits, learners, strict=True)
    ]
    snapshots = [
        Network(network.sizes, network.parameters.copy()) for network in networks
    ]
    totals = np.zeros((2, 2, len(fits)))
    lookback = max(trainer.length for trainer in fits) - 1
    rows = np.zeros((lookback, fits[0].sizes[0]), np.float32)
    for batch in batches:
        rows = np.concatenate(
            [rows[len(rows) - lookback :], unpack_vectors(batch["features"])]
        )
        labels, held_out = np.asarray(batch["label_binary"]), np.asarray(
            batch["held_out"]
        )
        for i, trainer in enumerate(fits):
            splits = [
                np.flatnonzero(np.asarray(batch[trainer.flag]) & (held_out == split))
                for split in (False, True)
            ]
            for split, indices in enumerate(splits):
                totals[:, split, i] += trainer.cost(
                    snapshots[i], rows, indices + lookback, labels[indices]
                ), len(indices)
            for indices in (
                mini_batches(
                    splits[0],
                    batch_size,
                    generator,
                    min(trainer.length, _WINDOWS_PER_RUN),
                )
                if rate
                else ()
            ):
                gradient = trainer.gradient(
                    networks[i], rows, indices + lookback, labels[indices]
                )
                learners[i].step(gradient, rate, len(indices))
    return totals
