"""Reproducible train/test splits and unshuffled holdout cuts.

Rows are ordered by ``(seeded_hash(seed, key), key)`` - a pseudo-random order
that any engine can recompute and that does not depend on the input's row
order or partitioning.  The first ``floor(fraction * n)`` rows form the first
part, so part sizes are exact (``randomSplit`` gives only approximate sizes).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.hashing import HASH_HEX_DIGITS, seeded_hash
from lodestar.operators.positions import HASH_BUCKET_BITS, positions_by_uniform_hash

HASH_BITS = 4 * HASH_HEX_DIGITS
TRAIN, TEST = "train", "test"
FIT, VALIDATION = "fit", "validation"


def train_test_split(df: DataFrame, key: str, train_size: float = 0.75, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train'/'test') and ``pos`` (0-based position within the part).

    Both parts are disjoint and cover every row, and the train part has
    exactly ``floor(train_size * n)`` rows.  The hash is uniform, so global
    positions come from fixed-width hash ranges (no sampling, no
    materialization).
    """
    hashed = df.withColumn("_h", seeded_hash(seed, F.col(key)))
    ranked, n, _ = positions_by_uniform_hash(hashed, "_h", key, "_pos")
    n_train = math.floor(train_size * n)
    is_train = F.col("_pos") < n_train
    return ranked.select(
        *[c for c in df.columns],
        F.when(is_train, F.lit(TRAIN)).otherwise(F.lit(TEST)).alias("split"),
        F.when(is_train, F.col("_pos")).otherwise(F.col("_pos") - n_train).alias("pos"),
    )


def in_train_part(df: DataFrame, key: str, train_size: float = 0.75, seed: int = 42) -> Column:
    """Condition that holds for exactly the rows of ``train_test_split``'s train part.

    No row is moved: rows are counted in fixed-width hash ranges, and only the
    range that holds the cut is ranked, down to the cut.
    """
    hashed = df.select(seeded_hash(seed, F.col(key)).alias("_h"), key)
    in_range = F.shiftright("_h", HASH_BITS - HASH_BUCKET_BITS)
    counts = sorted(tuple(r) for r in hashed.groupBy(in_range.alias("_range")).count().collect())
    left = math.floor(train_size * sum(count for _, count in counts))
    if not left:
        return F.lit(False)
    for number, count in counts:
        if left <= count:
            break
        left -= count
    last = hashed.where(in_range == number).orderBy("_h", key).limit(left).agg(
        F.max(F.struct("_h", key)).alias("_last")).first()["_last"]
    own = seeded_hash(seed, F.col(key))
    return (own < last["_h"]) | ((own == last["_h"]) & (F.col(key) <= last[key]))


def split_with_subset_positions(df: DataFrame, key: str, subset: Column, subset_pos: str,
                                train_size: float = 0.75, seed: int = 42) -> tuple[DataFrame, int, int]:
    """``train_test_split`` that also numbers the rows satisfying ``subset``.

    ``subset_pos`` is a row's position among the subset rows in split order.
    The train part is a prefix of that order, so for subset rows of the train
    part it is also their position among the subset's train rows - what a
    holdout cut of, say, complete training rows needs - and it comes from the
    same counting job and window as the split.  Returns the rows, n and the
    size of the train part.
    """
    hashed = df.withColumn("_h", seeded_hash(seed, F.col(key)))
    ranked, n, _ = positions_by_uniform_hash(hashed, "_h", key, "_pos", flags={subset_pos: subset})
    n_train = math.floor(train_size * n)
    is_train = F.col("_pos") < n_train
    out = ranked.select(
        *[c for c in df.columns],
        F.when(is_train, F.lit(TRAIN)).otherwise(F.lit(TEST)).alias("split"),
        F.when(is_train, F.col("_pos")).otherwise(F.col("_pos") - n_train).alias("pos"),
        F.col(subset_pos),
    )
    return out, n, n_train
