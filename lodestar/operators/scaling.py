"""Standardization with statistics fitted on one part of the data.

``fit_standardizer`` computes, for each column, the mean and the *sample*
standard deviation in one aggregation; the scale is that deviation, or 1 when
it is 0 or undefined (a constant column or a single row), so a constant
column standardizes to 0 and inverts back exactly.  Only 2 numbers per
column reach the driver.  ``transform`` and ``inverse`` are plain column
arithmetic with the statistics as literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _scale(std: Column) -> Column:
    return F.when(std.isNull() | (std == 0), F.lit(1.0)).otherwise(std)


def column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name, n, mean, std, scale`` (lazy, one aggregation)."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}")]
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"), F.col(f"m{i}").alias("mean"),
                 F.col(f"s{i}").alias("std"))
        for i, c in enumerate(columns)])
    rows = wide.select(F.inline(entries))
    return rows.withColumn("scale", _scale(F.col("std")))


@dataclass
class Standardizer:
    """Per-column mean and scale fitted on training rows."""

    means: dict[str, float]
    scales: dict[str, float]
    counts: dict[str, int] | None = None

    def transform(self, df: DataFrame, columns: Sequence[str] | None = None, prefix: str = "z_",
                  keep: Sequence[str] = ()) -> DataFrame:
        """``keep`` columns plus ``prefix + c = (c - mean) / scale`` for each column."""
        columns = list(columns or self.means)
        return df.select(*keep, *[self.z(F.col(c), c).alias(prefix + c) for c in columns])

    def z(self, value: Column, column: str) -> Column:
        return (value - F.lit(self.means[column])) / F.lit(self.scales[column])

    def inverse(self, value: Column, column: str) -> Column:
        """Back to original units: ``z * scale + mean``."""
        return value * F.lit(self.scales[column]) + F.lit(self.means[column])


def fit_standardizer(df: DataFrame, columns: Sequence[str]) -> Standardizer:
    """Fit on ``df`` (callers pass complete training rows)."""
    rows = column_stats(df, columns).collect()
    means = {r["column_name"]: r["mean"] for r in rows}
    scales = {r["column_name"]: r["scale"] for r in rows}
    counts = {r["column_name"]: r["n"] for r in rows}
    return Standardizer(means, scales, counts)
