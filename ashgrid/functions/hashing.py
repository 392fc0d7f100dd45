"""Seeded, partitioning-independent pseudo-random numbers.

``rand()``, ``randomSplit`` and ``monotonically_increasing_id`` depend on how
rows fall into partitions, so a rerun after an executor loss or with a
different layout would draw differently.  Instead every draw is a hash of
(seed, salt, key): the first 8 hex digits of md5('seed:salt:key') divided by
2**32, a number in [0, 1) that is identical in any engine that has md5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_uniform(key, salt: str, seed: int = 42) -> Column:
    """Uniform [0, 1) draw determined by (seed, salt, key)."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def seeded_bigint(key, salt: str, seed: int = 42) -> Column:
    """A 60-bit integer draw for ordering (fewer ties than the uniform)."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
