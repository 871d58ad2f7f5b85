"""Deterministic random values that depend only on a row's key and a seed.

Unlike ``rand()``, they do not change with partitioning, row order or task retries.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    cos,
    floor,
    greatest,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)


def random_sort_key(seed: str, *key: str | Column) -> Column:
    """Return a random 64-bit sort key. For a single bigint key the hash is collision-free, so there are no ties."""
    return xxhash64(lit(seed), *key)


def uniform(seed: str, *key: str | Column) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (shiftrightunsigned(random_sort_key(seed, *key), 12) + 0.5) / float(1 << 52)


def normal(seed: str, *key: str | Column) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2.0 * log(uniform(f"{seed}:radius", *key)))
    return radius * cos(2.0 * math.pi * uniform(f"{seed}:angle", *key))


def unit_poisson(uniform_sample: Column) -> Column:
    """Sample from a Poisson distribution with mean 1 by inverting its CDF.

    Results are capped at 17, because the remaining tail probability is below the uniform sample's resolution.
    """
    cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(17))
    return coalesce(
        *[
            when(uniform_sample <= probability, count)
            for count, probability in enumerate(cdf)
        ],
        lit(17),
    )


def approx_poisson(mean: Column, normal_sample: Column) -> Column:
    """Approximate a Poisson sample by rounding a normal sample with a Cornish-Fisher skew correction.

    Suitable for means above about 10.
    """
    return greatest(
        floor(
            mean
            + sqrt(mean) * normal_sample
            + (normal_sample * normal_sample - 1) / 6
            + 0.5
        ),
        lit(0),
    )


def random_integer(low: Column, high: Column, seed: str, *key: str | Column) -> Column:
    """Sample an integer from ``[low, high)``, returning ``low`` if the bounds are equal."""
    return low + floor(uniform(seed, *key) * (high - low))


def add_gaussian_noise(
    value: Column, stddev: float, seed: str, *key: str | Column
) -> Column:
    """Apply multiplicative Gaussian noise with the given relative standard deviation."""
    return value * (1.0 + stddev * normal(seed, *key))
