"""What the vector searches share: usable rows, the best pairs of a block, and the final ranking."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors that are not null or empty and hold finite numbers only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix of doubles."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def keep_best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Indices of each query's ``k`` best pairs: highest score, then smallest id.

    A pair that occurs again with the same score counts once.
    """
    order = np.lexsort((ids, -score, query))
    q, i, s = query[order], ids[order], score[order]
    again = np.zeros(len(order), bool)
    again[1:] = (q[1:] == q[:-1]) & (i[1:] == i[:-1]) & (s[1:] == s[:-1])
    order, q = order[~again], q[~again]
    if not len(order):
        return order
    first = np.flatnonzero(np.append(True, q[1:] != q[:-1]))
    rank = np.arange(len(q)) - np.repeat(first, np.diff(np.append(first, len(q))))
    return order[rank < k]


def rank_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id``, ``score`` of each query's ``k`` best pairs."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("vec_id"))
    ranked = pairs.dropDuplicates(["query_id", "vec_id", "score"]).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
