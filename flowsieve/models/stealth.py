"""Schedule for the stealth weight, which controls how strongly the attacker optimises for evasion.

The weight increases while the detection rate exceeds the threshold and decreases otherwise.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    greatest,
    least,
    lit,
    try_element_at,
    when,
)

# Schedule parameters: initial weight, detection rate threshold, step sizes and bounds.
INITIAL_WEIGHT = 0.35
DETECTION_RATE_THRESHOLD = 0.80
RISE, FALL = 0.08, 0.03
HIGHEST, LOWEST = 1.2, 0.10


def next_weight(weight: float, detection_rate: float) -> float:
    """Return the updated weight after a round with the given detection rate."""
    return (
        min(HIGHEST, weight + RISE)
        if detection_rate > DETECTION_RATE_THRESHOLD
        else max(LOWEST, weight - FALL)
    )


def replay_weights(detection_rates: Column | str) -> Column:
    """Return the weight after each round in an array of detection rates. Null rates count as below the threshold."""

    def append_next_weight(weights: Column, rate: Column) -> Column:
        weight = coalesce(try_element_at(weights, lit(-1)), lit(INITIAL_WEIGHT))
        increased = least(lit(HIGHEST), weight + RISE)
        decreased = greatest(lit(LOWEST), weight - FALL)
        return array_append(
            weights,
            when(rate > DETECTION_RATE_THRESHOLD, increased).otherwise(decreased),
        )

    return aggregate(detection_rates, array().cast("array<double>"), append_next_weight)
