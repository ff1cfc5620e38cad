"""Arithmetic that safely handles division by zero, large logits and non-finite input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, greatest, lit, log1p, try_divide, when


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is finite, or null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def safe_divide(numerator: Column | str, divisor: Column | str) -> Column:
    """Return the quotient, or 0 when the divisor is 0."""
    return null_to_zero(try_divide(numerator, divisor))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null when ``total`` is 0."""
    return try_divide(100.0 * part, total)


def softplus(value: Column) -> Column:
    """Compute ln(1 + e^value) without overflow."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))
