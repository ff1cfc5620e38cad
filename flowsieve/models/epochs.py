"""Data-parallel, epoch-based training for models that Spark ML cannot fit or report metrics for.

Each epoch is one Spark job. Every shard of the cached examples trains a local copy of the model on
mini-batches, and the copies are averaged (iterative parameter mixing; McDonald et al., 2010). Only
parameters are transferred. Shard assignment and sort order derive from row keys, so a seeded fit is
reproducible regardless of input layout, and shards can be recomputed after an executor failure.
"""

import copy
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsieve.frames import cached
from flowsieve.functions.draws import seeded_hash
from flowsieve.operators.folding import tree_aggregate_partitions
from flowsieve.settings import TrainOptions

# Mini-batches are sampled from chunks of this many consecutive rows in a shard.
_CHUNK_ROWS = 8192


class Learner:
    """A parameter vector and its Adam optimizer state (Kingma and Ba, 2015)."""

    def __init__(self, parameters: np.ndarray, momentum: float = 0.9) -> None:
        self.momentum = momentum
        self.state = np.stack(
            [parameters, np.zeros_like(parameters), np.zeros_like(parameters)]
        )
        self.steps = 0
        self.examples = 0

    @property
    def parameters(self) -> np.ndarray:
        """The current parameters, which ``step`` updates in place."""
        return self.state[0]

    def step(self, gradient: np.ndarray, learning_rate: float, examples: int) -> None:
        """Apply one Adam update using the mean gradient of a mini-batch of size ``examples``."""
        parameters, first_moment, second_moment = self.state
        self.steps += 1
        self.examples += examples
        buffer = gradient - first_moment
        buffer *= 1 - self.momentum
        first_moment += buffer
        np.square(gradient, out=buffer)
        buffer -= second_moment
        buffer *= 0.001
        second_moment += buffer
        bias_correction = math.sqrt(1 - 0.999**self.steps) / (
            1 - self.momentum**self.steps
        )
        np.sqrt(second_moment, out=buffer)
        buffer += 1e-8
        parameters -= np.divide(
            learning_rate * bias_correction * first_moment, buffer, out=buffer
        )

    def mixed_with(self, other: "Learner") -> "Learner":
        """Return the average of two learners, weighted by the number of examples each saw this epoch."""
        merged = copy.copy(self)
        merged.steps, merged.examples = (
            max(self.steps, other.steps),
            self.examples + other.examples,
        )
        merged.state = self.state + (other.state - self.state) * (
            other.examples / max(merged.examples, 1)
        )
        return merged


type ShardPass = Callable[
    [Iterator[pa.RecordBatch], list[Learner], np.random.Generator], np.ndarray
]


@dataclass(frozen=True)
class Shards:
    """Cached examples partitioned into ``count`` fixed shards."""

    examples: DataFrame
    count: int
    seed: int

    def run_epoch(
        self, epoch: int, learners: Sequence[Learner], shard_pass: ShardPass
    ) -> tuple[list[Learner], np.ndarray]:
        """Run ``shard_pass`` on every shard and return the averaged learners and the summed results."""
        seed = self.seed

        def train_shard(
            batches: Iterator[pa.RecordBatch], shard_id: int
        ) -> tuple[list[Learner], np.ndarray]:
            replicas = copy.deepcopy(list(learners))
            for learner in replicas:
                learner.examples = 0
            return replicas, shard_pass(
                _rebatch_fixed_size(batches),
                replicas,
                np.random.default_rng([seed, epoch, shard_id]),
            )

        def merge(left: tuple, right: tuple) -> tuple:
            return [
                a.mixed_with(b) for a, b in zip(left[0], right[0], strict=True)
            ], left[1] + right[1]

        return tree_aggregate_partitions(self.examples, train_shard, merge, self.count)


@contextmanager
def sharded(
    examples: DataFrame,
    rows: int,
    unit: Sequence[str],
    order: Sequence[str],
    options: TrainOptions,
    *last: str,
) -> Iterator[Shards]:
    """Hash-partition and cache the examples, keeping each ``unit`` contiguous and sorted by ``order``.

    Rows flagged by a column in ``last`` sort after all other rows, so they do not affect how those are batched.
    Unless set in ``options``, the shard count scales with the square root of ``rows``, the approximate row
    count: a billion rows produce about a thousand shards.
    """
    num_shards = options.shards or math.isqrt(rows) // 32 + 2
    seed = options.seed
    sort_keys = [*last, seeded_hash(seed, "shard", *unit), *unit, *order]
    partitioned_df = examples.repartition(num_shards, *unit).sortWithinPartitions(
        *sort_keys
    )
    with cached(partitioned_df.drop(*unit, *order)) as cached_df:
        yield Shards(cached_df, num_shards, seed)


def mini_batches(
    indexes: np.ndarray, batch_size: int, rng: np.random.Generator, block_size: int = 1
) -> list[np.ndarray]:
    """Shuffle ``indexes`` in contiguous blocks and split them evenly into batches of at most ``batch_size``."""
    count = len(indexes)
    shuffled = indexes[
        np.argsort(rng.random(count)[np.arange(count) // block_size], kind="stable")
    ]
    return np.array_split(shuffled, math.ceil(count / batch_size)) if count else []


def _rebatch_fixed_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into fixed-size chunks so training is independent of the session's Arrow batch size."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        while sum(map(len, pending)) >= _CHUNK_ROWS:
            combined = pa.concat_batches(pending)
            yield combined[:_CHUNK_ROWS]
            pending = [combined[_CHUNK_ROWS:]]
    if sum(map(len, pending)):
        yield pa.concat_batches(pending)


def log_loss(
    logits: np.ndarray, labels: np.ndarray, attack_weight: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's class-weighted log loss and its gradient with respect to the logit."""
    weights = np.where(labels == 1, attack_weight, 1.0).astype(logits.dtype)
    probabilities = 0.5 + 0.5 * np.tanh(logits / 2)
    return weights * np.logaddexp(
        0, np.where(labels == 1, -logits, logits)
    ), weights * (probabilities - labels)
