"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand()``, they do not depend on partitioning or row order, so task retries and reruns on a
different input layout produce the same values. Values generated with different salts are independent.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

# SplitMix64 generator constants (Steele, Lea and Flood, 2014).
_SPLITMIX_STEP = 0x9E3779B97F4A7C15
_SPLITMIX_MIXES = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def seeded_hash(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Hash the seed, salt and key columns to a uniformly distributed 64-bit integer."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(seeded_hash(seed, salt, *key_cols), 11) * 2.0**-53


def below(
    upper_bound: Column | int, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a pseudorandom integer in [0, ``upper_bound``)."""
    return pmod(seeded_hash(seed, salt, *key_cols), upper_bound)


def standard_normal_rows(seeds: np.ndarray, size: int) -> np.ndarray:
    """Generate a row of ``size`` independent standard normals per ``seeded_hash`` value, using Box-Muller.

    Each hash seeds its own SplitMix64 sequence, so a row's values do not depend on the rest of its batch.
    """
    bits = (
        seeds.astype(np.uint64)[:, None]
        + np.arange(1, size + 1, dtype=np.uint64) * _SPLITMIX_STEP
    )
    for shift, factor in _SPLITMIX_MIXES:
        bits = (bits ^ bits >> shift) * factor
    radius = np.sqrt(-2.0 * np.log(((bits >> 32) + 0.5) * 2.0**-32))
    return radius * np.cos((bits & 0xFFFFFFFF) * (np.pi * 2.0**-32))
