"""Deterministic pseudorandom sampling.

Each sample is a hash of a seed, a salt and the row key. Unlike `rand(seed)`, it is unaffected by
row order, partitioning and task retries.
"""

from collections.abc import Mapping
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

SEED = 42

_FRACTION_BITS = 53


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Sample uniformly from [0, 1). Samples with different salts are independent."""
    bits = xxhash64(xxhash64(lit(f"{seed}:{salt}")), *keys)
    return shiftrightunsigned(bits, 64 - _FRACTION_BITS) * 2.0**-_FRACTION_BITS


def uniform_integer(sample: Column, low: int, high: int) -> Column:
    """Map a uniform sample to an integer from `low` to `high` inclusive."""
    return floor(sample * (high - low + 1)) + low


def uniform_amount(sample: Column, low: int, high: int) -> Column:
    """Map a uniform sample to a two-decimal amount from `low` to `high` inclusive."""
    cents = uniform_integer(sample, low * 100, high * 100)
    return (cents * lit(Decimal("0.01"))).cast("decimal(10,2)")


def weighted_choice(sample: Column, weights: Mapping[object, float]) -> Column:
    """Map a uniform sample to a key of `weights`, with probability proportional to its weight."""
    total_weight = sum(weights.values())
    *thresholds, (last, _) = zip(weights, accumulate(weights.values()))
    return coalesce(
        *(
            when(sample < bound / total_weight, lit(value))
            for value, bound in thresholds
        ),
        lit(last),
    )
