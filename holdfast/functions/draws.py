"""Deterministic random values derived by hashing a row's key.

Unlike ``rand()``, they do not depend on partitioning or row order, so they are reproducible across
task retries, reruns and cluster sizes.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


class KeyedRandom:
    """Generates per-row random values from key columns. Each ``salt`` gives an independent set of values."""

    def __init__(self, *key: str | Column, seed: int = DEFAULT_SEED) -> None:
        self._key = key
        self._seed = seed

    def ticket(self, salt: str) -> Column:
        """Return a uniformly distributed 64-bit hash. It is collision-free for a single BIGINT key."""
        return F.xxhash64(F.lit(f"{self._seed}/{salt}"), *self._key)

    def uniform(self, salt: str) -> Column:
        """Return a uniform random double in ``[0, 1)``."""
        return F.shiftrightunsigned(self.ticket(salt), 11) / float(1 << 53)

    def integer(self, salt: str, low: int | Column, high: int | Column) -> Column:
        """Return a random BIGINT between ``low`` and ``high``, inclusive."""
        return F.floor(self.uniform(salt) * (high - low + 1)) + low

    def choice(self, salt: str, options: Sequence[Any]) -> Column:
        """Pick one of the given values or expressions uniformly at random."""
        index = self.integer(salt, 0, len(options) - 1).cast("int")
        return F.get(F.array(*map(F.lit, options)), index)
