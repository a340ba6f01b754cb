"""Deterministic pseudorandom values generated by hashing row values with a seed.

Unlike `rand`, they do not depend on partitioning, so results are reproducible across reruns, task
retries and storage layouts.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 52

# The probability that a Poisson(1) sample exceeds this is below the resolution of `uniform`.
_MAX_POISSON_COUNT = 17


def uniform(seed: int, *key_columns: Column | str) -> Column:
    """Sample uniformly from the open interval (0, 1). Null key values are skipped when hashing."""
    bits = F.shiftrightunsigned(
        F.xxhash64(*key_columns, F.lit(seed)), 64 - _MANTISSA_BITS
    )
    return (bits + 0.5) * 2.0**-_MANTISSA_BITS


def unit_poisson(uniform_sample: Column) -> Column:
    """Convert a uniform sample to a Poisson(1) count using inverse transform sampling."""
    pmf = (math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT))
    branches = [
        F.when(uniform_sample < cdf, count) for count, cdf in enumerate(accumulate(pmf))
    ]
    return F.coalesce(*branches, F.lit(_MAX_POISSON_COUNT))
