"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into segments, and each segment is summarized by its mean and
deviation.  For segments of length l, the squared distance of two vectors is at
least the sum of l * ((m1 - m2)^2 + (d1 - d2)^2), so their inner product is at
most the sum of l * (m1 * m2 + d1 * d2).  One segment gives the coarsest
bound, more segments give closer ones.  A pair is dropped at the first
resolution whose bound lies below the k-th best product that its query already
has; products are computed only for the pairs that are left.

Rows with similar statistics share a cell, and the range of the statistics in a
cell bounds the products of all its rows at once.  Each query first searches one
promising cell.  Then it visits only those other cells whose bound reaches the
k-th best product found there; cells that no query visits are not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.vectors import keep_best, matrix, rank_pairs, usable
from lodestar.session import ensure_checkpoint_dir

SEGMENTS = (1, 4, 16)
#: Share of wanted pairs from which one matrix product is faster than single ones.
DENSE = 1 / 32


@dataclass(frozen=True)
class Cells:
    """Rows and range of statistics of each cell; the last cell holds vectors of lengths without a centre."""

    centres: dict[int, tuple[np.ndarray, np.ndarray]]  # vector length: numbers of its cells, their centres
    rows: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    def bounds(self, length: int, statistics: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cells for queries of this length, and the highest product that each query may find in each."""
        numbers, centres = self.centres[length]
        numbers = numbers[self.rows[numbers] > 0]
        low, high = (x[numbers, :centres.shape[1]] for x in (self.lowest, self.highest))
        highest = np.maximum(statistics, 0) @ high.T + np.minimum(statistics, 0) @ low.T
        return numbers, highest + _rounding(statistics, np.maximum(np.abs(low), np.abs(high)))[:, None]


def top_products(rows: DataFrame, queries: Column, k: int = 5, block_rows: int = 32_768,
                 block_queries: int = 8_192, segments: tuple[int, ...] = SEGMENTS, cell_rows: int = 8_192,
                 cells: int = 1_024, computed: Accumulator | None = None) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that ``queries`` admits.

    ``rows`` has ``vec_id`` and ``vector``, whose components are whole numbers
    (products are exact while they stay below 2^53).  Ties go to the smaller
    ``vec_id``, and no row finds its own id.  Returns ``query_id``, ``rank``,
    ``vec_id``, ``score``.

    There is a cell for every ``cell_rows`` rows, but at most ``cells``; their
    centres are rows chosen by a hash of the id.  A task compares at most about
    ``block_rows`` rows of a cell with ``block_queries`` queries.  ``computed``
    receives the number of products that were computed.

    Vectors that are null, empty or hold null or non-finite components take no
    part; vectors of another length than the query's are no candidates.  A
    repeated row counts once.  An empty table gives no rows.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    good = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"),
        F.size("vector").alias("length"), queries.alias("is_query"))
    wanted = min(cells, -(-good.count() // cell_rows)) or 1
    centres = _centres(good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).toArrow(), segments[-1])
    placed = good.mapInArrow(_place(centres, wanted, segments[-1]),
                             "vec_id bigint, vector array<double>, length int, is_query boolean, cell int, "
                             "statistics array<double>")
    found = _describe(placed, centres, wanted, 2 * segments[-1])
    asked = placed.where("is_query").select("vec_id", "vector", "length", "statistics")

    def search(visits: DataFrame) -> DataFrame | None:
        """The best pairs of all visits, or None if there are none."""
        counts = dict(visits.groupBy("cell").count().collect())
        if not counts:
            return None
        of_cell = lambda values: F.get(F.lit([int(v) for v in values]), F.col("cell"))
        query_blocks = of_cell(-(-counts.get(c, 0) // block_queries) for c in range(wanted + 1))
        row_blocks = of_cell(-(-found.rows // block_rows))
        deal = lambda blocks: F.pmod(F.xxhash64("vec_id"), blocks).cast("int")
        every = lambda blocks: F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int")))
        cell = ["length", "cell", "query_block", "row_block"]
        base = placed.where(query_blocks > 0).select("length", "cell", "vec_id", "vector",
                                                     deal(row_blocks).alias("row_block"),
                                                     every(query_blocks).alias("query_block"))
        visiting = visits.select("length", "cell", "vec_id", "vector", "least", deal(query_blocks).alias("query_block"),
                                 every(row_blocks).alias("row_block"))
        return visiting.groupBy(*cell).cogroup(base.groupBy(*cell)).applyInArrow(
            _compare(k, segments, computed), "query_id bigint, vec_id bigint, score bigint")

    visit = "vec_id bigint, vector array<double>, length int, least double, cell int"
    first = search(asked.withColumn("least", F.lit(None).cast("double")).mapInArrow(_visits(found, k, True), visit))
    if first is None:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    first = rank_pairs(first, k).checkpoint()
    if np.count_nonzero(found.rows[:-1]) < 2:
        return first
    least = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
    others = search(asked.join(least, "vec_id", "left").select(*asked.columns, "least").mapInArrow(
        _visits(found, k, False), visit))
    return first if others is None else rank_pairs(first.drop("rank").unionByName(others), k)


def _centres(sample: pa.Table, segments: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Numbers and statistics of the sampled vectors of each length."""
    lengths = sample["length"].to_numpy()
    return {int(n): (at, segment_statistics(matrix(sample["vector"].take(pa.array(at))), segments))
            for n in np.unique(lengths) for at in [np.flatnonzero(lengths == n)]}


def _by_length(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Rows of equal length with their number and vectors."""
    for batch in batches:
        lengths = batch.column("length").to_numpy()
        for n in np.unique(lengths):
            part = batch.take(pa.array(np.flatnonzero(lengths == n)))
            yield int(n), part, matrix(part.column("vector"))


def _place(centres: dict[int, tuple[np.ndarray, np.ndarray]], rest: int, segments: int) -> Callable:
    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the statistics of each vector and the cell with the nearest centre."""
        for length, batch, vectors in _by_length(batches):
            statistics = segment_statistics(vectors, segments)
            cell = np.full(len(vectors), rest)
            if length in centres:
                numbers, middle = centres[length]
                cell = numbers[np.argmin((middle**2).sum(axis=1) - 2 * statistics @ middle.T, axis=1)]
            yield batch.append_column("cell", pa.array(cell.astype(np.int32))).append_column(
                "statistics", pa.ListArray.from_arrays(np.arange(len(cell) + 1, dtype=np.int32) * statistics.shape[1],
                                                       statistics.ravel()))
    return place


def _describe(placed: DataFrame, centres: dict[int, tuple[np.ndarray, np.ndarray]], rest: int, width: int) -> Cells:
    """Count the rows of all cells and take the range of their statistics."""
    ranges = [f(F.get("statistics", F.lit(i))).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max))
              for i in range(width)]
    rows, table = np.zeros(rest + 1, np.int64), np.zeros((rest + 1, 2 * width))
    for cell, n, *values in placed.groupBy("cell").agg(F.count(F.lit(1)), *ranges).collect():
        rows[cell], table[cell] = n, [v or 0.0 for v in values]
    return Cells(centres, rows, table[:, :width], table[:, width:])


def _visits(cells: Cells, k: int, first: bool) -> Callable:
    def visits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each cell that a query visits: its first one, or all others that may hold better rows."""
        for length, batch, vectors in _by_length(batches):
            if length not in cells.centres:
                query = np.arange(len(vectors) if first else 0)
                cell = np.full(len(query), len(cells.rows) - 1)
            else:
                statistics = matrix(batch.column("statistics"))
                numbers, highest = cells.bounds(length, statistics)
                # the first cell has high products in its middle and, if possible, k rows beside the query
                middle = (cells.lowest + cells.highest)[numbers, :statistics.shape[1]] / 2
                start = np.argmax(np.where(cells.rows[numbers] > min(k, cells.rows[numbers].max() - 1),
                                           statistics @ middle.T, -np.inf), axis=1)
                chosen = np.arange(len(numbers)) == start[:, None]
                if not first:
                    least = batch.column("least").fill_null(-np.inf).to_numpy(zero_copy_only=False)
                    chosen = ~chosen & (highest >= least[:, None])
                query, at = np.nonzero(chosen)
                cell = numbers[at]
            for s in range(0, len(query), 10_000):
                part = batch.select(["vec_id", "vector", "length", "least"]).take(pa.array(query[s:s + 10_000]))
                yield part.append_column("cell", pa.array(cell[s:s + 10_000].astype(np.int32)))
    return visits


def _compare(k: int, segments: tuple[int, ...], computed: Accumulator | None) -> Callable:
    def compare(q: pa.Table, x: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if q.num_rows and x.num_rows:
            ids = lambda t: t["vec_id"].to_numpy()
            least = q["least"].fill_null(-np.inf).to_numpy()
            *found, products = best_products(ids(q), matrix(q["vector"]), ids(x), matrix(x["vector"]), k, segments, least)
            if computed is not None:
                computed.add(products)
        return pa.table([pa.array(c.astype(np.int64)) for c in found], names=["query_id", "vec_id", "score"])
    return compare


def best_products(query_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int,
                  segments: tuple[int, ...] = SEGMENTS, least: np.ndarray | None = None,
                  chunk: int = 2_048) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Query ids, ids and products of the ``k`` best rows of ``x`` for each row of ``q``.

    Products below a query's ``least`` need not be found.  The last value is the
    number of products that were computed.
    """
    levels = [s for s in segments if s <= q.shape[1]]
    q_levels, x_levels = [[segment_statistics(v, s) for s in levels] for v in (q, x)]
    unique = len(np.unique(ids)) == len(ids)
    found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)  # query, id, product
    least = np.full(len(q), -np.inf) if least is None else least.copy()
    computed = 0
    for start in range(0, len(x), chunk):
        rows = slice(start, start + chunk)
        left = query_ids[:, None] != ids[rows]
        for q_level, x_level in zip(q_levels, x_levels):
            highest = pair_products(q_level, x_level[rows], left)[0]
            left &= highest >= (least - _rounding(q_level, x_level[rows]))[:, None]
        products, more = pair_products(q, x[rows], left)
        computed += more
        if unique and products.shape[1] > k:
            least = np.maximum(least, np.partition(products, -k, axis=1)[:, -k])
        query, column = np.nonzero((products >= least[:, None]) & (products > -np.inf))
        new = query, ids[rows][column], products[query, column]
        found = tuple(np.concatenate(pair) for pair in zip(found, new))
        best = keep_best(*found, k)
        found = tuple(column[best] for column in found)
        lowest = np.full(len(q), np.inf)
        np.minimum.at(lowest, found[0], found[2])
        full = np.bincount(found[0], minlength=len(q)) == k
        least[full] = np.maximum(least, lowest)[full]
    return query_ids[found[0]], found[1], found[2], computed


def pair_products(q: np.ndarray, x: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, int]:
    """Products of the wanted pairs, minus infinity for all others, and how many were computed."""
    count = np.count_nonzero(wanted)
    if count > DENSE * wanted.size:
        return np.where(wanted, q @ x.T, -np.inf), wanted.size
    products = np.full(wanted.shape, -np.inf)
    query, row = np.nonzero(wanted)
    for s in range(0, count, 1 << 16):
        a, b = query[s:s + (1 << 16)], row[s:s + (1 << 16)]
        products[a, b] = np.einsum("ij,ij->i", q[a], x[b])
    return products, count


def _rounding(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """More than rounding can change the products of each row of ``q`` with rows of ``x``."""
    return 1e-12 * np.linalg.norm(q, axis=1) * np.linalg.norm(x, axis=1).max(initial=0) + 1e-6


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that their products add up to the bound.

    Vectors shorter than ``segments`` have a segment for each component.
    """
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    parts = [vectors[:, a:b] for a, b in zip(edges, edges[1:])]
    return np.stack([f(p, axis=1) * np.sqrt(p.shape[1]) for p in parts for f in (np.mean, np.std)], axis=1)
