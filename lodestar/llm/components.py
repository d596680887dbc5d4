"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected to.

    ``edges`` has the columns ``a`` and ``b``.  Only nodes with an edge to
    another node are returned, roots left out.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node that it knows.
    Both keep the components and shrink their depth fast.  Each round is
    written to the checkpoint folder; only two totals reach the driver.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    before = None
    while (now := _state(links)) != before:
        links = _small_step(_large_step(links)).checkpoint()
        before = now
    return links


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first())


def _large_step(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    smallest = both.groupBy("node").agg(F.min("root").alias("smallest"))
    linked = both.join(smallest, "node").where(F.col("root") > F.col("node"))
    return linked.select(F.col("root").alias("node"), F.least("smallest", "node").alias("root")).distinct()


def _small_step(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("node").agg(F.min("root").alias("smallest"))
    others = links.join(smallest, "node").where(F.col("root") != F.col("smallest")).select(
        F.col("root").alias("node"), F.col("smallest").alias("root"))
    return smallest.select("node", F.col("smallest").alias("root")).union(others).distinct()
