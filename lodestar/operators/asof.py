"""Attaching to each row the version that was the latest one at its time.

A version counts from its own time until the next version of the same key, so
each time falls into at most one period.  Periods are laid out by day, and rows
find theirs by key and day: an ordinary equi-join, in which a key that holds
most of the rows is spread over its days and split further by adaptive
execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.times import utc_day


def with_periods(versions: DataFrame, key: Sequence[str], time: str, until: str = "valid_to") -> DataFrame:
    """Add ``until``: the time of the key's next version (null for the last one)."""
    return versions.withColumn(until, F.lead(time).over(Window.partitionBy(*key).orderBy(time)))


def latest_before(rows: DataFrame, time: str, versions: DataFrame, version_time: str, key: str, tie: str,
                  columns: Sequence[str]) -> DataFrame:
    """All ``rows`` with ``columns`` of the latest version that isn't later than ``time``.

    ``key`` must agree; of versions of the same time the one with the greatest
    ``tie`` counts.  Rows without such a version, key or time get nulls.
    Versions with a null key or time are left out.
    """
    first, last = rows.agg(F.min(utc_day(F.col(time))), F.max(utc_day(F.col(time)))).first()
    order = [version_time, tie]
    best = versions.where(F.col(key).isNotNull() & F.col(version_time).isNotNull()).groupBy(key, version_time).agg(
        F.max_by(F.struct(*dict.fromkeys([*order, *columns])), tie).alias("_version"))
    periods = with_periods(best, [key], version_time, "_until")
    begins, ends = utc_day(F.col(version_time)), utc_day(F.col("_until"))
    begins, ends = F.greatest(begins, F.lit(first)), F.least(ends, F.lit(last))
    by_day = periods.where(begins <= ends).select(
        F.col(key).alias("_key"), F.col(version_time).alias("_from"), "_until", "_version",
        F.explode(F.sequence(begins, ends)).alias("_day"))
    at = rows[time]
    found = rows.join(by_day, (rows[key] == by_day["_key"]) & (utc_day(at) == by_day["_day"]) & (at >= by_day["_from"])
                      & (by_day["_until"].isNull() | (at < by_day["_until"])), "left")
    return found.select(*[rows[c] for c in rows.columns], *[F.col(f"_version.{c}").alias(c) for c in columns])
