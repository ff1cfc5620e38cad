"""Expressions that convert detector logits to probabilities, labels, confidence scores and threat levels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    format_string,
    greatest,
    lit,
    nanvl,
    when,
)

from flowsieve.functions.arrays import bind
from flowsieve.functions.numeric import is_finite
from flowsieve.settings import ATTACK_THRESHOLD

DISPLAY_DECIMALS = 6


def sigmoid(logit: Column) -> Column:
    """Compute 1 / (1 + e^-logit)."""
    return 1.0 / (1.0 + exp(-logit))


def probability(logit: Column) -> Column:
    """Return the sigmoid of ``logit``, or null if the logit is non-finite, which indicates non-finite input."""
    return bind(logit, lambda z: when(is_finite(z), sigmoid(z)))


def safe_sigmoid(logit: Column) -> Column:
    """Return the sigmoid of a logit that may have overflowed: 1 or 0 if it is infinite, null if it is NaN."""
    return nanvl(sigmoid(logit), lit(None))


def is_flagged(attack_probability: Column) -> Column:
    """Return whether the probability meets the attack threshold. A null probability returns false."""
    return coalesce(attack_probability >= ATTACK_THRESHOLD, lit(False))


def predicted_label(attack_probability: Column) -> Column:
    """Return 1 for a predicted attack, otherwise 0."""
    return is_flagged(attack_probability).cast("int")


def shown(value: Column | str) -> Column:
    """Round ``value`` for display. Thresholds are applied before rounding."""
    return F.round(value, DISPLAY_DECIMALS)


def verdict(attack_probability: Column) -> Column:
    """Return the predicted class name, ``ATTACK`` or ``BENIGN``."""
    return when(is_flagged(attack_probability), "ATTACK").otherwise("BENIGN")


def confidence_text(attack_probability: Column) -> Column:
    """Format the probability of the predicted class as a percentage, such as ``97.30%``."""
    confidence = 100.0 * greatest(attack_probability, 1.0 - attack_probability)
    return when(attack_probability.isNotNull(), format_string("%.2f%%", confidence))


def threat_level(attack_percent: Column) -> Column:
    """Map the percentage of flagged traffic to a threat level."""
    return (
        when(attack_percent < 30, "LOW")
        .when(attack_percent < 60, "MODERATE")
        .when(attack_percent < 80, "HIGH")
        .otherwise("CRITICAL")
    )
