"""Keyed random draws.

A draw is a pure function of a seed, a purpose (salt) and a row key, so it is
the same on every retry, repartitioning or rerun, unlike ``rand(seed)``, whose
values depend on how rows are split into partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tokenledger.functions.values import col

TWO_POW_53 = float(2 ** 53)


def keyed_hash(seed: int, salt: str, *keys: str | Column) -> Column:
    """A 64-bit hash of seed, salt and key columns."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[col(k) for k in keys])


def keyed_uniform(seed: int, salt: str, *keys: str | Column) -> Column:
    """A uniform draw on [0, 1) from the top 53 bits of the keyed hash."""
    return F.shiftrightunsigned(keyed_hash(seed, salt, *keys), 11).cast("double") / F.lit(TWO_POW_53)


def keyed_choice(n: int | Column, seed: int, salt: str, *keys: str | Column) -> Column:
    """A uniform zero-based index below ``n`` (``n`` must be positive)."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.floor(keyed_uniform(seed, salt, *keys) * n).cast("long")
