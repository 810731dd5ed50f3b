"""Deterministic pseudorandom values derived by hashing a row's key.

Unlike ``rand()``, they do not depend on row position, so they are reproducible across runs,
partitionings and task retries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.cells import quoted

SEED = 42


def random_long(key: str, salt: str, seed: int = SEED) -> Column:
    """Return a pseudorandom 64-bit integer. Different salts give independent values.

    The key is hashed as a string, so a row gets the same value whether read from CSV or Parquet.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), F.expr(f"CAST({quoted(key)} AS STRING)"))


def random_uniform(key: str, salt: str, seed: int = SEED) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_long(key, salt, seed), 12) + 0.5) / float(2**52)


def random_normal(key: str, salt: str, seed: int = SEED) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log(random_uniform(key, f"{salt} radius", seed)))
    return radius * F.cos(2.0 * math.pi * random_uniform(key, f"{salt} angle", seed))
