"""Repeatable pseudo-random values derived from keys instead of RAND().

``rand(seed)`` depends on how rows are partitioned, so two runs over the same
input can differ. A hash of the row's key and a seed is the same on every run
and on any cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_int(n: int, seed: int, *keys: Column | str) -> Column:
    """An integer in [0, n) fixed by the keys and the seed."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(n)).cast("int")


def keyed_coin(seed: int, *keys: Column | str) -> Column:
    """A boolean fixed by the keys and the seed."""
    return keyed_int(2, seed, *keys) == 1
