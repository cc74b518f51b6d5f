"""Deterministic, hash-based random values.

``rand(seed)`` depends on partitioning, so a retried task can produce different values. These
values depend only on a hash of the seed, the row key and the name of the draw.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


class DeterministicRandom:
    """Independent random draws per row ``key``. The same name always yields the same value."""

    def __init__(self, seed: int, *key: Column | str) -> None:
        self._row = (F.lit(seed).cast("long"), *key)

    def bits(self, name: str) -> Column:
        """Return 64 random bits, e.g. for use as a random sort key."""
        return F.xxhash64(*self._row, F.lit(zlib.crc32(name.encode())).cast("long"))

    def fraction(self, name: str) -> Column:
        """Sample uniformly from [0, 1)."""
        return F.shiftrightunsigned(self.bits(name), 64 - _MANTISSA_BITS) / float(
            2**_MANTISSA_BITS
        )

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return F.pmod(self.bits(name), F.lit(high - low + 1)) + low

    def normal(self, name: str, mean: Column, stddev: Column) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log(1 - self.fraction(f"{name} radius")))
        return mean + stddev * radius * F.cos(
            2 * math.pi * self.fraction(f"{name} angle")
        )

    def element(self, name: str, choices: Column) -> Column:
        """Sample one element uniformly from a non-empty array."""
        return F.get(choices, F.pmod(self.bits(name), F.size(choices)).cast("int"))

    def weighted_index(self, name: str, weights: Sequence[int]) -> Column:
        """Sample an index in proportion to ``weights``. Integer weights avoid rounding gaps."""
        bounds = list(accumulate(weights))
        sample = self.integer(name, 0, bounds[-1] - 1)
        indices = [
            F.when(sample >= bound, index)
            for index, bound in enumerate(bounds, start=1)
        ]
        return F.greatest(F.lit(0), *indices)

    def weighted(self, name: str, weights: Mapping[str, int]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its value."""
        return F.get(
            F.lit(list(weights)), self.weighted_index(name, list(weights.values()))
        )
