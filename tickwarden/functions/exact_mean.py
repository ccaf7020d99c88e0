"""Means without accumulated rounding error, for both Spark columns and NumPy arrays.

The rule thresholds are inclusive, and markets with fixed lot sizes hit them exactly: after fifty
trades of 0.01, a trade of 0.1 is ten times the mean, but naive floating-point summation misses the
threshold. Each value is therefore split into high and low parts of 26 bits (Dekker, 1971). Sums of
these parts have spare precision, so the mean is rounded only once, at the end.
"""

from typing import TypeVar

import numpy as np
from pyspark.sql import Column

Numbers = TypeVar("Numbers", Column, np.ndarray)

_SPLIT_FACTOR = 2.0**27 + 1
# Scaling by a power of two is exact, and keeps the split and the sums from overflowing.
_HEADROOM = 2.0**32


def _high_part(values: Numbers) -> Numbers:
    scaled = values * _SPLIT_FACTOR
    return scaled - (scaled - values)


def split_high_low(values: Numbers) -> tuple[Numbers, Numbers]:
    """Split each value into scaled high and low parts, to be summed separately."""
    scaled = values * (1 / _HEADROOM)
    high = _high_part(scaled)
    return high, scaled - high


def mean_from_split_sums(high_sum: Numbers, low_sum: Numbers, count: int) -> Numbers:
    """Compute the mean of `count` values from the sums of their `split_high_low` parts."""
    approx_mean = _high_part(high_sum / count)
    return (
        approx_mean + (high_sum - approx_mean * count + low_sum) / count
    ) * _HEADROOM
