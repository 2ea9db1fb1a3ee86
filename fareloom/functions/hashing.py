"""Deterministic, hash-based pseudorandom values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def deterministic_randint(seed: int, *key_cols: Column | str, outcomes: int) -> Column:
    """Return a uniform integer from 0 to ``outcomes - 1`` that depends only on the seed and key columns.

    Unlike ``rand``, a hash of the row key is stable across repartitioning and task retries.
    """
    return F.pmod(F.xxhash64(F.lit(seed), *key_cols), F.lit(outcomes))
