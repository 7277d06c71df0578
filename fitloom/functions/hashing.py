"""Deterministic pseudorandom values generated by hashing row keys.

Each value depends only on the seed, the salt and the key, so it is stable across task retries and
independent of the table's physical layout. Different salts produce independent values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_bits(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return 64 pseudorandom bits as a bigint."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def random_below(upper_bound: int, seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed integer from 0 to ``upper_bound - 1``."""
    return F.pmod(random_bits(seed, salt, *keys), F.lit(upper_bound))


def random_fraction(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(random_bits(seed, salt, *keys), 11) / float(2**53)
