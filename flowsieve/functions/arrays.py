"""Expressions over feature vectors.

Features are stored in a single array column. This keeps query plans small and their generated code
short enough for the JVM to compile, regardless of the number of features.
"""

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    lit,
    map_from_arrays,
    named_struct,
    sort_array,
    transform,
    zip_with,
)


def array_literal(
    values: Iterable | np.ndarray, element_type: str = "double"
) -> Column:
    """Build an array literal that is sent to the JVM in one call and constant-folded by the optimizer."""
    items = values.tolist() if isinstance(values, np.ndarray) else list(values)
    return from_json(lit(json.dumps(items)), f"array<{element_type}>")


def map_literal(entries: Mapping, key_type: str, value_type: str) -> Column:
    """Build a map literal for per-class lookups without a join."""
    return map_from_arrays(
        array_literal(entries, key_type), array_literal(entries.values(), value_type)
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row however often it is referenced."""
    return transform(array(value), lambda bound: func(bound))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown, so downstream filters read it instead of recomputing it."""
    return explode(array(value))


def all_finite(vector: Column | str) -> Column:
    """Return true if no element is null, NaN or infinite."""
    # NaN sorts above infinity, and array_contains returns null if there is no match and the array has a null.
    return coalesce(
        (array_max(vector) < math.inf) & ~array_contains(vector, -math.inf), lit(False)
    )


def to_float32(vector: Column | str) -> Column:
    """Round every element to the nearest 32-bit float."""
    return (col(vector) if isinstance(vector, str) else vector).cast("array<float>")


def dot(vector: Column | str, weights: np.ndarray) -> Column:
    """Compute the dot product with constant weights in double precision."""
    products = zip_with(
        vector, array_literal(weights), lambda value, weight: value * weight
    )
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def as_columns(vector: str, names: Sequence[str]) -> list[Column]:
    """Expand the array column ``vector`` into one named column per element."""
    return [
        expr(f"get({vector}, {position}) AS {quoted(name)}")
        for position, name in enumerate(names)
    ]


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def collect_in_order(value: Column | str, order_by: Column | str) -> Column:
    """Aggregate a bounded group's values into an array sorted by ``order_by``."""
    pairs = collect_list(named_struct(lit("order"), order_by, lit("value"), value))
    return sort_array(pairs)["value"]
