"""Seeded pseudo-random draws computed from a key, not from partitioning.

``u = (X + 0.5) / 2**32`` where ``X`` is the first 8 hex digits of
``md5('<salt>:<seed>:<key>')`` read as an unsigned integer. The draw of a
row depends only on its key, so splits, A/B groups and noise are identical
on every rerun, under any partitioning and after executor loss.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def seeded_digits(key: Column | str, salt: str, seed: int = 42) -> Column:
    """The draw of a key as 8 lower-case hex digits."""
    key = F.col(key) if isinstance(key, str) else key
    return F.substring(F.md5(F.concat(F.lit(f"{salt}:{seed}:"), key.cast("string"))), 1, 8)


def seeded_uniform(key: Column | str, salt: str, seed: int = 42) -> Column:
    """Uniform draw in (0, 1) from the key's decimal text."""
    x = F.conv(seeded_digits(key, salt, seed), 16, 10).cast("bigint")
    return (x.cast("double") + F.lit(0.5)) / F.lit(TWO_POW_32)


def seeded_normal(key: Column | str, salt: str, seed: int = 42) -> Column:
    """Standard normal draw by Box-Muller over two seeded uniforms.

    The two uniforms use the salts ``<salt>a`` and ``<salt>b``.
    """
    u1 = seeded_uniform(key, f"{salt}a", seed)
    u2 = seeded_uniform(key, f"{salt}b", seed)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
