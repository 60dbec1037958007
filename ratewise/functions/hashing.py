"""Seeded, partition-independent pseudo-random numbers built from MD5.

``md5_int(s)`` is the integer value of the first 15 hex digits of the MD5 of
the UTF-8 string ``s`` (a value in [0, 2^60)).  Because it depends only on the
string, every draw is the same whatever the partitioning, retries or executor
losses, unlike ``rand(seed)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SPACE = float(1 << 60)


def md5_int(s: Column) -> Column:
    """Integer value of the first 15 hex digits of md5(s)."""
    return F.conv(F.substring(F.md5(s), 1, 15), 16, 10).cast("bigint")


def key(*parts) -> Column:
    """Concatenate literals and columns into a hash key; numbers render in decimal."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    return F.concat(*[c.cast("string") for c in cols])


def sixteenth_weight(s: Column) -> Column:
    """A weight in {-1, -15/16, ..., 1}: (h(s) mod 33 - 16) / 16.

    Sixteenths keep sums of a few weights exact in floating point, which makes
    these weights useful as fixed, reproducible model parameters.
    """
    return (F.pmod(md5_int(s), F.lit(33)) - F.lit(16)).cast("double") / F.lit(16.0)


def unit_uniform(s: Column) -> Column:
    """A uniform draw in the open interval (0, 1) from the hash of ``s``."""
    return (md5_int(s).cast("double") + F.lit(0.5)) / F.lit(HASH_SPACE)
