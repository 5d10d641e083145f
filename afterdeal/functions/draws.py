"""Deterministic random draws seeded by a per-row key.

A row gets the same draws regardless of partitioning or task retries.
"""

import math

import numpy as np

# Increment and mixing rounds of the SplitMix64 generator (Steele et al., 2014).
_INCREMENT = 0x9E3779B97F4A7C15
_MIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def poisson_draws(keys: np.ndarray, count: int) -> np.ndarray:
    """Draw ``count`` Poisson variates with mean 1 per 64-bit key."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
    quantiles = np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(float)
    return quantiles[
        _random_bits(keys, math.ceil(count / 4)).view(np.uint16)[:, :count]
    ]


def normal_draws(keys: np.ndarray, count: int) -> np.ndarray:
    """Draw ``count`` standard normal variates per 64-bit key using the Box-Muller transform."""
    uniform = ((_random_bits(keys, 2 * count) >> np.uint64(12)) + 0.5) / 2**52
    return np.sqrt(-2 * np.log(uniform[:, :count])) * np.cos(
        2 * np.pi * uniform[:, count:]
    )


def _random_bits(keys: np.ndarray, count: int) -> np.ndarray:
    increments = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_INCREMENT)
    return _mix(_mix(keys.astype(np.uint64))[:, None] + increments)


def _mix(bits: np.ndarray) -> np.ndarray:
    for shift, multiplier in _MIX_ROUNDS:
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(multiplier)
    return bits
