"""Forward and backward passes for a small dense network with layer normalisation, GELU and a linear output."""

import math
from collections.abc import Callable, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from flowsieve.frames import create_local_dataframe
from flowsieve.schema import table_schema

_NORM_EPSILON = 1e-5
# Small enough for a block's hidden activations to fit in one CPU core's cache.
_BLOCK_ROWS = 192
_GRID_STEP, _GRID_END = 1 / 256, 9.0
_GRID = np.arange(-_GRID_END, _GRID_END + _GRID_STEP, _GRID_STEP)
_GRID_CDF = np.array([math.erfc(-point / math.sqrt(2)) / 2 for point in _GRID])
_GRID_DENSITY = np.exp(-_GRID * _GRID / 2) / math.sqrt(2 * math.pi)
_NARROW_CDF, _NARROW_DENSITY = np.array([_GRID_CDF, _GRID_DENSITY], np.float32)
# At this magnitude, float32 spacing is one grid step: adding it rounds to the grid, and the low bits give the index.
_GRID_ROUNDER = np.float32(2**23 * _GRID_STEP)


class Layer(NamedTuple):
    """Views into a network's parameters; ``weights`` has one row per unit."""

    weights: np.ndarray
    bias: np.ndarray
    gain: np.ndarray
    offset: np.ndarray


class Network:
    """A dense network backed by one flat parameter vector. ``sizes`` lists the layer widths, input first."""

    def __init__(self, sizes: Sequence[int], parameters: np.ndarray) -> None:
        self.sizes = tuple(sizes)
        self.parameters = parameters
        self.layers = []
        for n_in, n_out in pairwise(sizes):
            chunk = parameters[: n_out * (n_in + 3)]
            parameters = parameters[n_out * (n_in + 3) :]
            self.layers.append(
                Layer(
                    chunk[: -3 * n_out].reshape(n_out, n_in),
                    *chunk[-3 * n_out :].reshape(3, n_out)
                )
            )

    @classmethod
    def initial(cls, sizes: Sequence[int], rng: np.random.Generator) -> "Network":
        """Create a randomly initialised float32 network."""
        parts = []
        for n_in, n_out in pairwise(sizes):
            parts += [
                rng.uniform(-1, 1, n_out * n_in) / math.sqrt(n_in),
                np.repeat([0, 1, 0], n_out),
            ]
        return cls(sizes, np.concatenate(parts).astype(np.float32))

    @classmethod
    def from_units(cls, units: Sequence[Row]) -> "Network":
        """Rebuild a network from the rows of a ``network_units`` table."""
        sorted_units = sorted(units, key=lambda unit: (unit.layer_no, unit.unit_no))
        layers = [
            list(layer)
            for _, layer in groupby(sorted_units, key=lambda unit: unit.layer_no)
        ]
        fields = ("weights", "bias", "norm_gain", "norm_offset")
        parts = [
            np.ravel([unit[field] for unit in layer])
            for layer in layers
            for field in fields
        ]
        return cls(
            [len(sorted_units[0].weights), *map(len, layers)], np.concatenate(parts)
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the network to a DataFrame with the ``network_units`` schema."""
        net_f64 = Network(self.sizes, self.parameters.astype(float))
        units = [
            (layer_no, *unit)
            for layer_no, layer in enumerate(net_f64.layers, 1)
            for unit in zip(*layer, strict=True)
        ]
        return create_local_dataframe(
            spark,
            [(index, *unit) for index, unit in enumerate(units)],
            table_schema("network_units"),
        )

    def outputs(self, x: np.ndarray) -> np.ndarray:
        """Run the forward pass in blocks so that working memory is independent of the row count."""
        starts = range(0, max(len(x), 1), _BLOCK_ROWS)
        return np.concatenate(
            [self.run(x[start : start + _BLOCK_ROWS])[0] for start in starts]
        )

    def run(
        self, x: np.ndarray
    ) -> tuple[np.ndarray, Callable[..., tuple[np.ndarray, np.ndarray | None]]]:
        """Run the forward pass and return the outputs and a ``backward`` function.

        ``backward`` maps output gradients to (parameter gradients, input gradients). Element-wise passes over
        the activations cost more than the matrix multiplications, so activations are updated in place and work
        needed only for gradients is deferred to ``backward``.
        """
        forward_cache = []
        for layer in self.layers[:-1]:
            x_norm = x @ layer.weights.T
            x_norm += layer.bias
            x_norm -= _row_means(x_norm)
            pre_activation = np.square(x_norm)
            std = np.sqrt(_row_means(pre_activation) + _NORM_EPSILON)
            x_norm /= std
            np.multiply(x_norm, layer.gain, out=pre_activation)
            pre_activation += layer.offset
            cdf, pdf = _normal_cdf_and_pdf(pre_activation)
            forward_cache.append((layer, x, std, x_norm, pre_activation, cdf, pdf))
            x = pre_activation * cdf

        def backward(
            grad: np.ndarray, to_inputs: bool = True
        ) -> tuple[np.ndarray, np.ndarray | None]:
            grad = grad.astype(x.dtype)
            weights = self.layers[-1].weights
            param_grads = [
                (grad.T @ x).ravel(),
                grad.sum(axis=0),
                np.zeros(2 * len(weights), x.dtype),
            ]
            for layer, inputs, std, x_norm, pre_activation, cdf, pdf in reversed(
                forward_cache
            ):
                grad = _input_gradients(grad, weights)
                weights = layer.weights
                buffer = pre_activation * pdf
                buffer += cdf
                grad *= buffer
                gain_grad = np.multiply(grad, x_norm, out=buffer).sum(axis=0)
                offset_grad = grad.sum(axis=0)
                grad *= layer.gain
                projection = _row_means(np.multiply(grad, x_norm, out=buffer))
                grad -= _row_means(grad)
                grad -= np.multiply(x_norm, projection, out=buffer)
                grad /= std
                param_grads[:0] = (
                    (grad.T @ inputs).ravel(),
                    grad.sum(axis=0),
                    gain_grad,
                    offset_grad,
                )
            return np.concatenate(param_grads, dtype=self.parameters.dtype), (
                _input_gradients(grad, weights) if to_inputs else None
            )

        return x @ self.layers[-1].weights.T + self.layers[-1].bias, backward


def _row_means(values: np.ndarray) -> np.ndarray:
    return np.add.reduce(values, axis=1, keepdims=True) / values.shape[1]


def _input_gradients(grad: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Backpropagate ``grad`` to a layer's inputs. For a single unit, broadcasting is faster than NumPy's matmul."""
    return grad * weights if len(weights) == 1 else grad @ weights


def _normal_cdf_and_pdf(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the standard normal CDF and PDF with a lookup table and Taylor expansion, as NumPy has no erf.

    Results are accurate to 1e-12 in float64. For float32, used in training, the first term gives enough precision.
    """
    delta = values.clip(-_GRID_END, _GRID_END)
    if values.dtype == np.float32:
        point = delta + _GRID_END
        point += _GRID_ROUNDER
        index = point.view(np.int32).astype(np.intp)
        index -= _GRID_ROUNDER.view(np.int32)
        point -= _GRID_ROUNDER + _GRID_END
        cdf = _NARROW_CDF.take(index, mode="clip")
        pdf = _NARROW_DENSITY.take(index, mode="clip")
        delta -= point
        delta *= pdf
        cdf += delta
        return cdf, pdf
    index = np.rint((delta + _GRID_END) / _GRID_STEP).astype(np.intp)
    point, cdf, pdf = (
        table.take(index, mode="clip") for table in (_GRID, _GRID_CDF, _GRID_DENSITY)
    )
    delta -= point
    curvature_term = delta * (point * point - 1) / 2
    return cdf + pdf * delta * (1 + delta * (curvature_term / 3 - point / 2)), pdf * (
        1 + delta * (curvature_term - point)
    )
