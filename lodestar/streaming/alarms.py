"""Alarms for hotels whose ratings fall, kept right while reviews stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.times import utc_day
from lodestar.operators.store import add_by_key, commit_version, read_current, read_totals
from lodestar.session import work_path
from lodestar.streaming.jobs import REVIEW_SCHEMA, _latest, _run, table_stream
from lodestar.streaming.versions import review_changes

#: Days of a comparison period, ratings that it needs, and the fall of the mean that raises an alarm.
DAYS, RATINGS, FALL = 30, 10, 1


def rating_falls(days: DataFrame) -> DataFrame:
    """``hotel_id, day, recent_mean, earlier_mean`` of all alarms, from ``hotel_id, day, n, total``.

    Each day with ratings compares the ``DAYS`` up to it with those before.
    Means are compared as whole numbers, so a fall of exactly ``FALL`` counts.
    """
    number = F.unix_date("day")
    upto = Window.partitionBy("hotel_id").orderBy(number)
    recent, earlier = upto.rangeBetween(1 - DAYS, 0), upto.rangeBetween(1 - 2 * DAYS, -DAYS)
    sums = days.where("n > 0").select(
        "hotel_id", "day", F.sum("n").over(recent).alias("n1"), F.sum("total").over(recent).alias("t1"),
        F.sum("n").over(earlier).alias("n0"), F.sum("total").over(earlier).alias("t0"))
    fallen = (F.col("t0") - FALL * F.col("n0")) * F.col("n1") >= F.col("t1") * F.col("n0")
    return sums.where((F.col("n1") >= RATINGS) & (F.col("n0") >= RATINGS) & fallen).select(
        "hotel_id", "day", (F.col("t1") / F.col("n1")).alias("recent_mean"), (F.col("t0") / F.col("n0")).alias("earlier_mean"))


def stream_rating_alarms(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         feed: DataFrame | None = None) -> DataFrame:
    """Raise and withdraw alarms with every micro-batch of the review feed.

    A batch changes the day totals of its hotels by what its reviews add and
    what the versions that they replace take back.  Only these hotels' alarms
    are worked out anew.  Totals and alarms are versioned by batch, so a
    restart neither loses nor repeats one.
    """
    root = work_dir or work_path(spark, "stream_rating_alarms")
    totals, alarms = f"{root}/days", f"{root}/alarms"
    feed = feed if feed is not None else table_stream(spark, data_dir, "reviews", REVIEW_SCHEMA)

    def update(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        rated = review_changes(spark, f"{root}/reviews", batch, version).where("rating is not null")
        changes = rated.groupBy("hotel_id", utc_day(F.col("posted_at")).alias("day")).agg(
            F.sum("change").alias("n"), F.sum(F.col("change") * F.col("rating")).alias("total")).persist()
        add_by_key(spark, totals, changes, ["hotel_id", "day"], ["n", "total"], version)
        touched = changes.select("hotel_id").distinct()
        now = rating_falls(read_totals(spark, totals, ["hotel_id", "day"], ["n", "total"], version).join(touched, "hotel_id", "left_semi"))
        before = read_current(spark, alarms, below=version)
        if before is not None:
            now = now.unionByName(before.join(touched, "hotel_id", "left_anti"))
        commit_version(now, alarms, version)
        changes.unpersist()

    _run(feed.writeStream.foreachBatch(update), f"{root}/checkpoint")
    return _latest(spark, alarms)


STREAM_RATING_ALARMS_SQL = """
WITH current AS (
  SELECT hotel_id, rating, CAST(posted_at AS DATE) AS day FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC,
          review DESC NULLS LAST, rating DESC NULLS LAST, hotel_id DESC, posted_at DESC) = 1),
rated AS (SELECT * FROM current WHERE rating IS NOT NULL),
periods AS (
  SELECT d.hotel_id, d.day,
         count(*) FILTER (WHERE r.day > d.day - 30) AS n1, sum(r.rating) FILTER (WHERE r.day > d.day - 30) AS t1,
         count(*) FILTER (WHERE r.day <= d.day - 30) AS n0, sum(r.rating) FILTER (WHERE r.day <= d.day - 30) AS t0
  FROM (SELECT DISTINCT hotel_id, day FROM rated) d
  JOIN rated r ON r.hotel_id = d.hotel_id AND r.day BETWEEN d.day - 59 AND d.day
  GROUP BY d.hotel_id, d.day)
SELECT hotel_id, day, t1::DOUBLE / n1 AS recent_mean, t0::DOUBLE / n0 AS earlier_mean
FROM periods WHERE n1 >= 10 AND n0 >= 10 AND t1 * n0 + n1 * n0 <= t0 * n1"""
