"""Deterministic pseudorandom values."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

SEED = 42


def deterministic_uniform(*key_cols: Column | str, seed: int = SEED) -> Column:
    """Hash the key and seed to a uniform value in [0, 1), independent of row order, partitioning and task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / float(2**53)
