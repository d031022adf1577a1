"""Deterministic pseudorandom column expressions.

Each value is derived from a hash of a seed, a salt and a key. Unlike ``rand()``, it is stable across repartitioning
and task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, pmod, when, xxhash64

PROBABILITY_RESOLUTION = 10**9


@dataclass(frozen=True)
class KeyedRandom:
    """Pseudorandom generator keyed by the ``key`` column. Different salts produce independent values."""

    key: Column
    seed: int

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
        hash_value = xxhash64(lit(f"{self.seed}/{salt}"), self.key)
        return pmod(hash_value, lit(high - low + 1)) + low

    def chance(self, salt: str, probability: float) -> Column:
        """Return a boolean column that is true with the given probability."""
        return self.integer(salt, 1, PROBABILITY_RESOLUTION) <= round(
            probability * PROBABILITY_RESOLUTION
        )

    def choice(self, salt: str, values: Sequence[str]) -> Column:
        """Sample uniformly from ``values``."""
        return lit(list(values))[self.integer(salt, 0, len(values) - 1).cast("int")]

    def weighted_choice(self, salt: str, weights: Mapping[str, int]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight."""
        sample = self.integer(salt, 1, sum(weights.values()))
        cases, cumulative_weight = [], 0
        for value, weight in weights.items():
            cumulative_weight += weight
            cases.append(when(sample <= cumulative_weight, value))
        return coalesce(*cases)
