"""Deterministic pseudo-random values.

Each value is a hash of the seed and the row key. Unlike ``rand``, it does not depend on partitioning,
so reruns and task retries produce the same results.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

DEFAULT_SEED = 42


def draw(salt: str, seed: int, *key: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer per key, independent across salts and seeds."""
    return xxhash64(lit(f"{salt}:{seed}"), *key)


def seeded_randint(
    upper_bound: int, salt: str, seed: int, *key: Column | str
) -> Column:
    """Return a uniformly distributed integer in ``[0, upper_bound)`` per key."""
    return pmod(draw(salt, seed, *key), lit(upper_bound))
