"""Deterministic per-key hashing and display helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2**32)


def seeded_hash(key: Column, seed: int | str) -> Column:
    """Integer value of the first 8 hex digits of MD5('<seed>:<key>').

    Depends on nothing but the key and the seed, so a split or a draw made
    from it is the same whatever the partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def seeded_fraction(key: Column, seed: int | str) -> Column:
    """``seeded_hash`` scaled into [0, 1)."""
    return seeded_hash(key, seed) / F.lit(TWO_POW_32)


def display_id(user_id: Column) -> Column:
    """Short label 'User ' plus the last six digits of the id (not unique)."""
    return F.concat(F.lit("User "), F.right(user_id.cast("string"), F.lit(6)))
