"""Approximate nearest neighbours by cosine with cross-polytope hashing.

Random signs and fast Hadamard transforms, three times each, turn vectors like
a random rotation.  A turned unit vector hashes to the nearest signed axis, so
near vectors often share an axis.  Several tables with rotations of their own
hold every row under its axis.  A query looks into the buckets of its nearest
axes in each table, and the rows found there are compared exactly.

How many buckets a query needs depends on how close neighbours are, and how
small they should be on the number of rows.  Both are learned from a bounded
sample of rows; every row is indexed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.vectors import keep_best, matrix, rank_pairs, usable
from lodestar.session import ensure_checkpoint_dir

#: Comparisons that take as long as sending a query to one more bucket.
PROBE_COST = 500


class CrossPolytope:
    """``tables`` hash functions for vectors of ``length`` components.

    A bucket is named by the nearest axes of ``depth`` rotations together.
    """

    def __init__(self, length: int, tables: int = 8, depth: int = 1, seed: int = 7):
        self.length, self.tables, self.depth = length, tables, depth
        self.size = 1 << max(0, length - 1).bit_length()
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, depth, 3, self.size))

    @property
    def buckets(self) -> int:
        """Buckets of one table."""
        return (2 * self.size) ** self.depth

    def turned(self, vectors: np.ndarray, table: int, turn: int) -> np.ndarray:
        """Nearness of each vector to each signed axis of one rotation."""
        turned = np.zeros((len(vectors), self.size))
        turned[:, :self.length] = vectors
        for signs in self.signs[table, turn]:
            turned = hadamard(turned * signs)
        return np.concatenate([turned, -turned], axis=1)

    def nearest(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Buckets of each vector's ``probes`` nearest axes in every table: (rows, tables * probes)."""
        found = []
        for table in range(self.tables):
            bucket, total = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
            for turn in range(self.depth):
                # the best combinations are made of the best axes of each rotation
                near, axis = _largest(self.turned(vectors, table, turn), probes)
                total = (total[:, :, None] + near[:, None, :]).reshape(len(vectors), -1)
                bucket = (bucket[:, :, None] * 2 * self.size + axis[:, None, :]).reshape(len(vectors), -1)
                total, best = _largest(total, probes)
                bucket = np.take_along_axis(bucket, best, axis=1)
            found.append(table * self.buckets + bucket)
        return np.concatenate(found, axis=1)

    def probes_for(self, vectors: np.ndarray, k: int, recall: float, queries: int = 200) -> int:
        """Buckets per table with which queries among ``vectors`` find that share of their neighbours."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        likeness = unit[:queries] @ unit.T
        np.fill_diagonal(likeness, -2)
        near = np.argsort(-likeness, axis=1)[:, :min(k, len(unit) - 1)]
        query = np.repeat(np.arange(len(near)), near.shape[1])
        needed = np.full(near.size, self.buckets)
        for table in range(self.tables):
            turned = [self.turned(unit[:queries], table, turn) for turn in range(self.depth)]
            axes = [self.turned(unit[near.ravel()], table, turn).argmax(axis=1) for turn in range(self.depth)]
            total = sum(t[query, axis] for t, axis in zip(turned, axes))
            needed = np.minimum(needed, [_better(turned, q, least) + 1 for q, least in zip(query, total)])
        return int(np.quantile(needed, recall, method="higher")) if needed.size else 1


def _largest(values: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest values of each row (all, if fewer) and their columns."""
    if count == 1:
        column = values.argmax(axis=1)[:, None]
    elif count < values.shape[1]:
        column = np.argpartition(-values, count - 1, axis=1)[:, :count]
    else:
        column = np.tile(np.arange(values.shape[1]), (len(values), 1))
    return np.take_along_axis(values, column, axis=1), column


def _better(turned: list[np.ndarray], query: int, least: float) -> int:
    """Combinations of one axis per rotation that are nearer to a query than ``least``."""
    least += 1e-12
    if len(turned) == 1:
        return int((turned[0][query] > least).sum())
    last = np.sort(turned[1][query])
    return int((len(last) - np.searchsorted(last, least - turned[0][query], "right")).sum())


def fit_index(sample: np.ndarray, rows: int, k: int, recall: float, tables: int) -> tuple[CrossPolytope, int]:
    """The index that costs least for a table of ``rows`` rows, and the buckets to probe in each table.

    With one rotation buckets are large; with two they are small, which pays
    off in large tables unless it takes too many of them.
    """
    choices = []
    for depth in (1, 2):
        index = CrossPolytope(sample.shape[1], tables, depth)
        probes = index.probes_for(sample, k, recall)
        # rows compared by a query, and what it costs to send it to its buckets
        cost = rows * min(1.0, tables * probes / index.buckets) + PROBE_COST * tables * probes
        choices.append((cost, depth, index, probes))
    return min(choices, key=lambda choice: choice[:2])[2:]


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Normalized Walsh-Hadamard transform of each row (a power of two wide)."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(-1, size)
        half *= 2
    return rows / np.sqrt(size)


def nearest_neighbours(rows: DataFrame, queries: Column, k: int = 5, tables: int = 8, recall: float = 0.98,
                       sample_rows: int = 20_000, bucket_rows: int = 20_000) -> DataFrame:
    """The ``k`` rows of largest cosine found for each row that ``queries`` admits.

    ``rows`` has ``vec_id`` and ``vector``.  Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score``, the cosine in double precision.  Ties go to the
    smaller ``vec_id``; no row finds its own id.

    ``recall`` is the share of neighbours to find; the number of axes that it
    takes is learned from at most ``sample_rows`` rows.  Neighbours are farther
    apart in a sample, so the whole table does better.  Buckets beyond
    ``bucket_rows`` rows are searched in parts, none is cut short.  A query that
    finds fewer than ``k`` rows, as it lies apart from all others, is compared
    with every row.

    Vectors that are null, empty, zero or hold null or non-finite components
    take no part.  Vectors are compared with those of the same length.  A
    repeated row counts once.  An empty table gives no rows.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    vector = F.col("vector")
    good = rows.where(F.col("vec_id").isNotNull() & usable(vector) & F.exists(vector, lambda x: x != 0)).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), vector.cast("array<double>").alias("vector"),
        queries.alias("is_query"))
    found = spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    for length, count in sorted(map(tuple, good.groupBy(F.size("vector")).count().collect())):
        same = good.where(F.size("vector") == length)
        found = found.unionByName(_equally_long(same, count, k, tables, recall, sample_rows, bucket_rows))
    return found


def _equally_long(good: DataFrame, rows: int, k: int, tables: int, recall: float, sample_rows: int,
                  bucket_rows: int) -> DataFrame:
    """``nearest_neighbours`` of usable vectors of one length."""
    sample = good.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow()
    index, probes = fit_index(matrix(sample["vector"]), rows, k, recall, tables)

    def hashed(count: int):
        def buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = index.nearest(matrix(batch.column("vector")), count)
                offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                yield batch.append_column("buckets", pa.ListArray.from_arrays(
                    pa.array(offsets), pa.array(found.ravel())))
        return buckets

    def bucketed(part: DataFrame, count: int) -> DataFrame:
        found = part.select("vec_id", "vector").mapInArrow(
            hashed(count), "vec_id bigint, vector array<double>, buckets array<bigint>")
        return found.select(F.explode("buckets").alias("bucket"), "vec_id", "vector")

    indexed = bucketed(good, 1)
    # the few buckets that are searched in parts: tables * rows / bucket_rows at most
    large = indexed.groupBy("bucket").count().where(F.col("count") > bucket_rows).select(
        "bucket", F.ceil(F.col("count") / bucket_rows).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    stored = indexed.join(large, "bucket", "left").select(
        "bucket", F.pmod(F.xxhash64("vec_id"), parts).cast("int").alias("part"), "vec_id", "vector")
    asked = bucketed(good.where("is_query"), probes).join(large, "bucket", "left").select(
        "bucket", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "vec_id", "vector")

    def search(q: pa.Table, x: pa.Table) -> pa.Table:
        found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        if q.num_rows and x.num_rows:
            found = best_cosines(q["vec_id"].to_numpy(), matrix(q["vector"]),
                                 x["vec_id"].to_numpy(), matrix(x["vector"]), k)
        return pa.table(list(map(pa.array, found)), names=["query_id", "vec_id", "score"])

    def compared(asked: DataFrame, stored: DataFrame) -> DataFrame:
        return rank_pairs(asked.groupBy("bucket", "part").cogroup(stored.groupBy("bucket", "part")).applyInArrow(
            search, "query_id bigint, vec_id bigint, score double"), k)

    best = compared(asked, stored).checkpoint()
    served = best.where(F.col("rank") == min(k, rows - 1)).select(F.col("query_id").alias("vec_id"))
    alone = good.where("is_query").join(served, "vec_id", "left_anti").select("vec_id", "vector").checkpoint()
    count = alone.count()
    if not count:
        return best
    # the first table holds every row once; rows and queries are dealt anew, in parts of bounded size
    dealt = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    sent = lambda parts, kind: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast(f"array<{kind}>"))
    row_parts, query_parts = -(-rows // bucket_rows), -(-count // bucket_rows)
    everything = stored.where(F.col("bucket") < index.buckets).select(
        sent(query_parts, "bigint").alias("bucket"), dealt(row_parts).cast("int").alias("part"), "vec_id", "vector")
    asked = alone.select(dealt(query_parts).alias("bucket"), sent(row_parts, "int").alias("part"), "vec_id", "vector")
    return best.join(alone.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(
        compared(asked, everything).select(best.columns))


def best_cosines(query_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int,
                 chunk: int = 1_024) -> tuple[np.ndarray, ...]:
    """Query ids, ids and cosines of the ``k`` nearest rows of ``x`` for each row of ``q``."""
    q_norm, x_norm = np.sqrt((q * q).sum(axis=1)), np.sqrt((x * x).sum(axis=1))
    unit = x / x_norm[:, None]
    again = len(ids) - len(np.unique(ids))  # rows that may be repeats of another one
    take = k + again + 1
    found = []
    for start in range(0, len(q), chunk):
        near = (q[start:start + chunk] / q_norm[start:start + chunk, None]) @ unit.T
        near[query_ids[start:start + chunk, None] == ids] = -np.inf
        # what lies within rounding of the k-th best is compared exactly
        least = np.partition(near, -take, axis=1)[:, -take] if take < len(x) else np.full(len(near), -2.0)
        query, column = np.nonzero(near >= np.maximum(least - 1e-9, -2.0)[:, None])
        query += start
        score = (q[query] * x[column]).sum(axis=1) / (q_norm[query] * x_norm[column])
        best = keep_best(query, ids[column], score, k)
        found.append((query_ids[query[best]], ids[column[best]], score[best]))
    return tuple(np.concatenate(column) for column in zip(*found))
