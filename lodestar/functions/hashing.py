"""Seeded hashes that order or sample rows reproducibly on any engine.

``seeded_hash(seed, key)`` is the integer value of the first 15 hex digits of
``md5('<seed>:<key>')``: a 60-bit number that fits a signed bigint, is the same
for every run and partitioning, and can be recomputed by any SQL engine with
an md5 function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_HEX_DIGITS = 15
HASH_RANGE = 16 ** HASH_HEX_DIGITS


def seeded_hash(seed: int, key: Column) -> Column:
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    hex_prefix = F.substring(F.md5(text), 1, HASH_HEX_DIGITS)
    return F.conv(hex_prefix, 16, 10).cast("bigint")


def seeded_uniform(seed: int, key: Column) -> Column:
    """``seeded_hash`` scaled to a double in [0, 1)."""
    return seeded_hash(seed, key).cast("double") / F.lit(float(HASH_RANGE))
