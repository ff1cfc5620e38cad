"""Conversions between array columns and NumPy matrices, for the few steps that need matrix multiplication."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix. Null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1).astype(dtype, copy=False)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | None = None
) -> pa.ListArray:
    """Convert matrix rows, or consecutive segments of the given ``lengths``, to an Arrow list column."""
    if lengths is None:
        values, lengths = values.ravel(), np.full(len(values), values.shape[1])
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def pack_vectors(vectors: Column | str) -> Column:
    """Serialize each vector as float32 bytes, which Spark can cache and transfer without per-element overhead."""

    @arrow_udf("binary")
    def pack(batch: pa.Array) -> pa.Array:
        matrix = to_matrix(batch, np.float32)
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix[0].nbytes
        return pa.Array.from_buffers(
            pa.binary(),
            len(matrix),
            [None, pa.py_buffer(offsets), pa.py_buffer(matrix)],
        )

    return pack(vectors)


def unpack_vectors(packed: pa.Array) -> np.ndarray:
    """Deserialize a non-empty column produced by ``pack_vectors`` into a matrix."""
    rows = packed.cast(pa.binary(len(packed[0].as_py())))
    buffer = rows.buffers()[1].slice(
        rows.offset * rows.type.byte_width, len(rows) * rows.type.byte_width
    )
    return np.frombuffer(buffer, np.float32).reshape(len(rows), -1)


def map_vectors(
    vectors: Column | str, func: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a row-wise matrix-to-matrix ``func`` to an array column, one Arrow batch at a time."""

    @arrow_udf("array<double>")
    def map_batch(batch: pa.Array) -> pa.Array:
        with np.errstate(invalid="ignore", over="ignore"):
            return to_list_array(func(to_matrix(batch)).astype(np.float64, copy=False))

    return map_batch(vectors)
