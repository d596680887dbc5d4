"""Sufficient statistics of least squares in one pass over the rows.

For rows ``(x, y)`` with ``x`` of length d (the constant 1 included when a
bias is wanted) the squared loss depends on the data only through

    S_xx = sum x x^T   (d x d),   S_xy = sum x y   (d),   S_yy = sum y^2,   n.

Every gradient step, full-batch or on a fixed batch, is then a d x d
matrix-vector product, so a run of many steps costs one Spark aggregation plus
small NumPy work on the driver - only d^2 numbers, never rows, leave the
executors.

Two strategies compute the sums:

* narrow vectors (d <= ``FLAT_LIMIT``): one built-in ``sum`` per upper-triangle
  entry, fully code-generated, with map-side partial aggregation;
* wide vectors: each task adds up ``X^T X`` over its Arrow batches with NumPy
  and emits it as (index, value) rows, which a grouped ``sum`` adds up.  The
  shuffle carries d^2 numbers per task (per batch and group for grouped
  statistics), independent of the row count.

``grouped_gram`` computes the same statistics per group (one per mini-batch
step); its result has groups x d^2 numbers and is collected in blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLAT_LIMIT = 16


@dataclass
class GramStats:
    n: int
    xx: np.ndarray  # d x d
    xy: np.ndarray  # d
    yy: float

    def __add__(self, other: GramStats) -> GramStats:
        return GramStats(self.n + other.n, self.xx + other.xx, self.xy + other.xy, self.yy + other.yy)

    def mean_squared_error(self, theta: np.ndarray) -> float:
        """Of the predictions ``x . theta`` for the rows summed up here."""
        return float(self.yy - 2 * theta @ self.xy + theta @ self.xx @ theta) / self.n

    @property
    def dim(self) -> int:
        return self.xy.shape[0]


def _flat_columns(x: str, y: str, d: int) -> list:
    cols = [F.count(F.lit(1)).alias("n"), F.sum(F.col(y) * F.col(y)).alias("yy")]
    for i in range(d):
        cols.append(F.sum(F.col(x)[i] * F.col(y)).alias(f"xy_{i}"))
        for j in range(i, d):
            cols.append(F.sum(F.col(x)[i] * F.col(x)[j]).alias(f"xx_{i}_{j}"))
    return cols


def _stats_from_flat(row, d: int) -> GramStats:
    xx = np.zeros((d, d))
    xy = np.zeros(d)
    for i in range(d):
        xy[i] = row[f"xy_{i}"] or 0.0
        for j in range(i, d):
            xx[i, j] = xx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    return GramStats(int(row["n"]), xx, xy, float(row["yy"] or 0.0))


def _wide_gram(df: DataFrame, x: str, y: str, d: int, by: Sequence[str]) -> DataFrame:
    """Long-form sums ``(*by, idx, value)``: idx < d*d for S_xx, then S_xy, S_yy, n."""
    key_fields = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in by)
    schema = (key_fields + ", " if by else "") + "idx int, value double"
    size = d * d + d + 2

    def partial(batches):
        import pandas as pd

        for pdf in batches:
            if pdf.empty:
                continue
            for key, part in pdf.groupby(list(by), sort=False):
                xs = np.stack(part[x].to_numpy())
                ys = part[y].to_numpy(dtype=float)
                values = np.concatenate([(xs.T @ xs).ravel(), xs.T @ ys,
                                         [ys @ ys, float(len(ys))]])
                out = pd.DataFrame({"idx": np.arange(size, dtype="int32"), "value": values})
                key = key if isinstance(key, tuple) else (key,)
                for name, val in zip(by, key):
                    out.insert(len(out.columns) - 2, name, val)
                yield out

    def total(batches):
        import pyarrow as pa

        values = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                xs, ys = batch.column(0).flatten().to_numpy().reshape(-1, d), batch.column(1).to_numpy()
                values += np.concatenate([(xs.T @ xs).ravel(), xs.T @ ys, [ys @ ys, float(len(ys))]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype="int32")), pa.array(values)], names=["idx", "value"])

    rows = df.select(*by, x, y)
    sums = rows.mapInPandas(partial, schema) if by else rows.select(
        F.col(x).cast("array<double>"), F.col(y).cast("double")).mapInArrow(total, schema)
    return sums.groupBy(*by, "idx").agg(F.sum("value").alias("value"))


def _stats_from_long(values: dict[int, float], d: int) -> GramStats:
    arr = np.zeros(d * d + d + 2)
    for idx, value in values.items():
        arr[idx] = value
    return GramStats(int(round(arr[-1])), arr[: d * d].reshape(d, d), arr[d * d: d * d + d],
                     float(arr[-2]))


def gram(df: DataFrame, x: str, y: str, d: int) -> GramStats:
    """``S_xx, S_xy, S_yy, n`` over all rows (rows must be complete, length d)."""
    if d <= FLAT_LIMIT:
        return _stats_from_flat(df.agg(*_flat_columns(x, y, d)).first(), d)
    rows = _wide_gram(df, x, y, d, ()).collect()
    return _stats_from_long({r["idx"]: r["value"] for r in rows}, d)


def grouped_gram(df: DataFrame, key: str, x: str, y: str, d: int) -> dict:
    """``{group: GramStats}`` for every group of ``key``."""
    if d <= FLAT_LIMIT:
        rows = df.groupBy(key).agg(*_flat_columns(x, y, d)).collect()
        return {r[key]: _stats_from_flat(r, d) for r in rows}
    rows = _wide_gram(df, x, y, d, (key,)).collect()
    per_group: dict = {}
    for r in rows:
        per_group.setdefault(r[key], {})[r["idx"]] = r["value"]
    return {g: _stats_from_long(v, d) for g, v in per_group.items()}
