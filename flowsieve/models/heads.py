"""Detector heads: linear or neural models that score a single row or a window of rows.

A window's logit is a bias plus one term per step, and each term depends only on that step's row. Each row is
therefore evaluated once, and windows are scored from the per-row terms without copying any features.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr, when

from flowsieve.functions.arrays import with_pushdown_barrier, dot, quoted
from flowsieve.functions.matrices import map_vectors, to_list_array, to_matrix
from flowsieve.functions.numeric import is_finite
from flowsieve.functions.verdicts import probability, sigmoid
from flowsieve.models.network import Network
from flowsieve.operators.scaling import Scaler

# Weighted sums of raw features are scaled down by this factor so that finite inputs cannot overflow.
_OVERFLOW_HEADROOM = 2.0**100


class Head(ABC):
    """The model interface used by jobs. A non-finite input produces a non-finite logit."""

    bias: float

    @property
    @abstractmethod
    def length(self) -> int:
        """The number of consecutive rows in the model's input window."""

    @abstractmethod
    def terms(self, features: np.ndarray) -> np.ndarray:
        """Return each row's contribution to the logit for every position in a window."""

    @abstractmethod
    def logit(self, features: Column | str) -> Column:
        """Return the logit of a single row or a flattened window."""

    @abstractmethod
    def slopes(self, features: np.ndarray) -> np.ndarray:
        """Return the gradient of the logit with respect to each input row. For single-row models only."""

    @abstractmethod
    def for_raw_values(self, scaler: Scaler) -> "Head":
        """Return an equivalent model with feature scaling folded into its weights."""

    def step_terms(self, features: Column | str) -> Column:
        """Apply ``terms`` to a column of feature vectors."""
        return map_vectors(features, self.terms)

    def series_logits(self, series: Column | str) -> Column:
        """Return the logit of each complete sliding window in a non-empty array of rows, in order."""

        @arrow_udf("array<double>")
        def logits(batch: pa.Array) -> pa.Array:
            sizes = batch.value_lengths().to_numpy()
            steps = np.arange(self.length)
            end_idx = np.flatnonzero(
                np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                >= steps[-1]
            )
            with np.errstate(invalid="ignore", over="ignore"):
                sums = self.terms(to_matrix(batch.flatten()))[
                    end_idx[:, None] + steps - steps[-1], steps
                ].sum(axis=1)
            return to_list_array(self.bias + sums, np.maximum(sizes - steps[-1], 0))

        return logits(series)

    def probability(self, features: Column | str) -> Column:
        """Return the attack probability, or null if any input is infinite."""
        return probability(self.logit(features))

    def score_flows(
        self, flows_df: DataFrame, scaler: Scaler, output_col: str
    ) -> DataFrame:
        """Add each unscaled flow's attack probability as ``output_col``; null unless all model features are finite."""
        attack_prob = self.for_raw_values(scaler).probability(
            array(*map(quoted, scaler.columns))
        )
        return flows_df.withColumn(output_col, with_pushdown_barrier(attack_prob))


@dataclass(frozen=True)
class LinearHead(Head):
    """A linear model: logit = bias + dot(weights, features). ``weights`` has one row per step, oldest first."""

    bias: float
    weights: np.ndarray

    @property
    def length(self) -> int:
        return len(self.weights)

    def terms(self, features: np.ndarray) -> np.ndarray:
        return np.einsum("rf,sf->rs", features, self.weights)

    def logit(self, features: Column | str) -> Column:
        return self.bias + dot(features, self.weights.ravel())

    def slopes(self, features: np.ndarray) -> np.ndarray:
        return np.broadcast_to(self.weights, features.shape)

    def for_raw_values(self, scaler: Scaler) -> "LinearHead":
        weights = self.weights / scaler.spread
        return LinearHead(self.bias - float((weights * scaler.center).sum()), weights)

    def score_flows(
        self, flows_df: DataFrame, scaler: Scaler, output_col: str
    ) -> DataFrame:
        """Score flows with a native weighted sum of the columns, which Spark compiles into the scan."""
        raw_head = self.for_raw_values(scaler)
        column_weights = zip(
            scaler.columns,
            (raw_head.weights.ravel() / _OVERFLOW_HEADROOM).tolist(),
            strict=True,
        )
        weighted_sum = expr(
            " + ".join(
                f"{quoted(column)} * {weight!r}D" for column, weight in column_weights
            )
        )
        attack_prob = when(
            is_finite(col(output_col)),
            sigmoid(raw_head.bias + col(output_col) * _OVERFLOW_HEADROOM),
        )
        return flows_df.withColumn(
            output_col, with_pushdown_barrier(weighted_sum)
        ).withColumn(output_col, attack_prob)


@dataclass(frozen=True)
class NetworkHead(Head):
    """A neural model that maps a row to one output per step. The bias is part of its output layer."""

    network: Network
    bias = 0.0

    @property
    def length(self) -> int:
        return self.network.sizes[-1]

    def terms(self, features: np.ndarray) -> np.ndarray:
        return self.network.outputs(features)

    def logit(self, features: Column | str) -> Column:
        network, length = self.network, self.length

        def sum_step_terms(windows: np.ndarray) -> np.ndarray:
            terms = network.outputs(windows.reshape(-1, network.sizes[0]))
            return terms.reshape(-1, length, length).trace(axis1=1, axis2=2)[:, None]

        return map_vectors(features, sum_step_terms)[0]

    def slopes(self, features: np.ndarray) -> np.ndarray:
        logits, backward = self.network.run(features)
        return backward(np.ones_like(logits))[1]

    def for_raw_values(self, scaler: Scaler) -> "NetworkHead":
        raw_network = Network(self.network.sizes, self.network.parameters.astype(float))
        first_layer = raw_network.layers[0]
        first_layer.weights[:] /= scaler.spread
        first_layer.bias[:] -= first_layer.weights @ scaler.center
        return NetworkHead(raw_network)
