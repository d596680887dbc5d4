"""Count, mean and population variance, directly and from mergeable summaries.

A *summary* is ``(n, mean, variance)`` of a chunk of values, with population
variance (divide by n).  Summaries of disjoint chunks merge exactly:

    N = sum(n_i)
    mean = sum(n_i * m_i) / N
    variance = sum(n_i * (v_i + (m_i - mean)^2)) / N

This is the pooled form; it never subtracts two large squares, so it keeps
full precision where ``E[x^2] - E[x]^2`` collapses (values near 1e9).  Chunks
with ``n = 0`` contribute nothing, and an empty merge gives ``n = 0`` with
null mean and variance.

``moments`` computes summaries from raw values with Spark's built-in
``count``/``avg``/``var_pop``, whose partial aggregates are merged with the
same pooled rule inside the engine (map-side combine, then one final merge).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def moment_columns(value: Column) -> list[Column]:
    return [
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.var_pop(value).alias("variance"),
    ]


def moments(df: DataFrame, value: str | Column, by: Sequence[str | Column] = ()) -> DataFrame:
    """Summary of the non-null ``value`` per group (one global row without ``by``).

    Rows whose value is null still create their group, which then has ``n = 0``.
    """
    value = F.col(value) if isinstance(value, str) else value
    if by:
        return df.groupBy(*by).agg(*moment_columns(value))
    return df.agg(*moment_columns(value))


def _valid(df: DataFrame, n: str, mean: str, variance: str) -> DataFrame:
    return df.where((F.col(n) > 0) & F.col(mean).isNotNull() & F.col(variance).isNotNull())


def merge_moments(summaries: DataFrame, by: Sequence[str] = (), n: str = "n",
                  mean: str = "mean", variance: str = "variance") -> DataFrame:
    """Pool summaries into one summary per group (one global row without ``by``).

    The merged mean is needed inside the variance sum, so it is computed
    first: as a scalar subquery for the global merge (Spark runs it once and
    reuses the exchange of the main plan), and as a per-group table joined on
    the group keys otherwise.
    """
    useful = _valid(summaries, n, mean, variance).select(
        *by,
        F.col(n).cast("bigint").alias("_n"),
        F.col(mean).cast("double").alias("_m"),
        F.col(variance).cast("double").alias("_v"),
    )
    weighted_mean = F.sum(F.col("_n") * F.col("_m")) / F.sum("_n")
    if not by:
        # An empty input gives a null mean, hence null variance below.
        pooled_mean = useful.select(weighted_mean).scalar()
        merged = useful.agg(
            F.sum("_n").alias("_N"),
            F.sum(F.col("_n") * F.col("_m")).alias("_S"),
            F.sum(F.col("_n") * (F.col("_v") + F.pow(F.col("_m") - pooled_mean, 2))).alias("_Q"),
        )
        return merged.select(
            F.coalesce(F.col("_N"), F.lit(0)).cast("bigint").alias(n),
            F.when(F.col("_N") > 0, F.col("_S") / F.col("_N")).alias(mean),
            F.when(F.col("_N") > 0, F.col("_Q") / F.col("_N")).alias(variance),
        )
    group_means = useful.groupBy(*by).agg(weighted_mean.alias("_mu"))
    joined = useful.join(group_means, on=list(by), how="inner")
    merged = joined.groupBy(*by).agg(
        F.sum("_n").alias("_N"),
        F.first("_mu").alias("_mu"),
        F.sum(F.col("_n") * (F.col("_v") + F.pow(F.col("_m") - F.col("_mu"), 2))).alias("_Q"),
    )
    return merged.select(
        *by,
        F.col("_N").cast("bigint").alias(n),
        F.col("_mu").alias(mean),
        (F.col("_Q") / F.col("_N")).alias(variance),
    )


def pooled(parts: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Merge several summary tables with identical columns as one pool."""
    cols = [*by, "n", "mean", "variance"]
    union = parts[0].select(*cols)
    for part in parts[1:]:
        union = union.unionByName(part.select(*cols))
    return merge_moments(union, by=by)
