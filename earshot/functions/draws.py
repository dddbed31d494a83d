"""Deterministic random values derived from a seed and each row's keys.

``rand(seed)`` depends on a row's position within its partition, so its values can change when the data
is repartitioned or a task is retried. Hashing the keys gives stable results.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def random_bits(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return 64 pseudorandom bits. Different salts produce independent values."""
    return F.xxhash64(F.lit(seed), F.lit(salt), *keys)


def random_int_below(bits: Column, bound: Column | int) -> Column:
    """Return a uniformly distributed integer in ``[0, bound)``."""
    return F.pmod(bits, bound)


def between(bits: Column, low: int, high: int) -> Column:
    """Return a random integer from ``low`` to ``high``, inclusive."""
    return random_int_below(bits, high - low + 1) + low


def random_choice(bits: Column, values: tuple[str, ...]) -> Column:
    return F.get(F.lit(list(values)), random_int_below(bits, len(values)).cast("int"))


def uniform(bits: Column) -> Column:
    """Return a uniformly distributed value in ``(0, 1]``."""
    return (F.shiftrightunsigned(bits, 64 - _MANTISSA_BITS) + 1) / float(
        1 << _MANTISSA_BITS
    )


def normal(bits: Column, mean: float, stddev: float) -> Column:
    """Return a normally distributed value using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(uniform(bits)))
    return mean + stddev * radius * F.cos(2 * math.pi * uniform(F.xxhash64(bits)))


def nth_unused_int(n: Column, used_values: Column) -> Column:
    """Return the ``n``-th (zero-based) non-negative integer not in the ascending array ``used_values``."""
    return F.aggregate(
        used_values, n.cast("long"), lambda acc, x: acc + (x <= acc).cast("long")
    )


def sample_distinct_ints(bits: Column, bound: Column, sample_size: int) -> Column:
    """Return an array of ``sample_size`` distinct integers in ``[0, bound)``, or all of them if there are fewer."""

    def sample_next(sampled: Column, step: Column) -> Column:
        index = random_int_below(F.xxhash64(bits, step), bound - step)
        return F.array_append(sampled, nth_unused_int(index, F.array_sort(sampled)))

    steps = F.filter(
        F.sequence(F.lit(0), F.lit(sample_size)),
        lambda step: step < F.least(bound, F.lit(sample_size)),
    )
    return F.aggregate(steps, F.array().cast("array<long>"), sample_next)
