"""The nearest points on the earth, through grids of cells that fit the density around each place.

Places become points in space, so neither poles nor the date line need care.
With cells as wide as the search radius, all points within that radius lie in
the 27 cells around a place.  The smallest cell that holds a place and enough
points tells how far the search must go, and each place is searched once with
that radius.  So the pairs compared grow with the places, however dense they
lie.  Rows at one position share their search, and of several points
at one position only the first few by id can ever count.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import ensure_checkpoint_dir

EARTH_M = 6_371_000.0
#: Search radii in metres: each is twice the one before, and the last spans the earth.
RADII = [32.0 * 2 ** level for level in range(20)]


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in whole metres."""
    a1, o1, a2, o2 = map(F.radians, (lat1, lon1, lat2, lon2))
    half = F.pow(F.sin((a2 - a1) / 2), 2) + F.cos(a1) * F.cos(a2) * F.pow(F.sin((o2 - o1) / 2), 2)
    return F.round(2 * EARTH_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))).cast("bigint")


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


def _cells(width: Column) -> list[Column]:
    lat, lon = F.radians("lat"), F.radians("lon")
    return [F.floor(EARTH_M * part / width).alias(axis)
            for axis, part in zip("xyz", (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))]


def _with_reach(spots: DataFrame, points: DataFrame, enough: int) -> DataFrame:
    """``lat, lon, reach, radius``: a distance within which ``enough`` points lie (null: unknown), and a radius beyond it."""
    radii = F.explode(F.array(*map(F.lit, RADII[:-1]))).alias("radius")
    cells = ["radius", "x", "y", "z"]
    in_cells = lambda rows, *columns: rows.select("*", radii).select(*columns, "radius", *_cells(F.col("radius")))
    full = in_cells(points).groupBy(*cells).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= enough)
    own = in_cells(spots, "lat", "lon").join(full, cells).groupBy("lat", "lon").agg(F.min("radius").alias("radius"))
    own = own.select("lat", "lon", "radius", *_cells(F.col("radius")))
    inside = in_cells(points, F.col("lat").alias("lat2"), F.col("lon").alias("lon2")).join(full, cells, "left_semi")
    reach = own.join(inside, cells).groupBy("lat", "lon").agg(F.array_sort(F.collect_list(
        distance_m(*map(F.col, ("lat", "lon", "lat2", "lon2")))))[enough - 1].alias("reach"))
    beyond = F.coalesce(*[F.when(F.col("reach") < radius - 1, radius) for radius in RADII], F.lit(RADII[-1]))
    return spots.join(reach, ["lat", "lon"], "left").select("lat", "lon", "reach", beyond.alias("radius"))


def nearest_points(places: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """``id, point, metres`` of each place's ``k`` nearest points other than itself.

    Both tables have ``id``, ``lat`` and ``lon`` in degrees.  Ties go to the
    smaller id; a place with fewer other points gets them all.  Rows whose
    position isn't finite take no part.
    """
    ensure_checkpoint_dir(places.sparkSession)
    valid = _finite(F.col("lat")) & _finite(F.col("lon"))
    first = Window.partitionBy("lat", "lon").orderBy("id")
    points = points.where(valid).withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k + 1).select(
        F.col("id").alias("point"), "lat", "lon")
    places = places.where(valid).select("id", "lat", "lon")
    # one more than wanted, as a place may be one of the points itself
    spots = _with_reach(places.select("lat", "lon").distinct(), points, k + 1)
    parts = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spots = spots.repartition(parts, "lat", "lon").checkpoint()  # few bytes, but much work for each
    used = [row[0] for row in spots.select("radius").distinct().collect()]  # RADII at most

    around = F.explode(F.array(*[F.struct(*[F.lit(step).alias(axis) for step, axis in zip(steps, "ijk")])
                                 for steps in product((-1, 0, 1), repeat=3)]))
    near = spots.select("lat", "lon", "reach", "radius", *_cells(F.col("radius")), around.alias("_a")).select(
        "lat", "lon", "reach", "radius", *[(F.col(axis) + F.col(f"_a.{step}")).alias(axis) for axis, step in zip("xyz", "ijk")])
    cells = points.select("point", "lat", "lon", F.explode(F.array(*map(F.lit, used)).cast("array<double>")).alias("radius")).select(
        "point", F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "radius", *_cells(F.col("radius")))
    near = near.join(cells, ["radius", "x", "y", "z"]).select(
        "lat", "lon", "reach", "point", distance_m(*map(F.col, ("lat", "lon", "lat2", "lon2"))).alias("metres")).where(
        F.col("reach").isNull() | (F.col("metres") <= F.col("reach")))
    best = Window.partitionBy("lat", "lon").orderBy("metres", "point")
    near = near.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= k + 1).groupBy("lat", "lon").agg(
        F.array_sort(F.collect_list(F.struct("metres", "point"))).alias("_near"))
    others = F.filter("_near", lambda other: other["point"] != F.col("id"))
    return places.join(near, ["lat", "lon"]).select("id", F.explode(F.slice(others, 1, k)).alias("_o")).select(
        "id", "_o.point", "_o.metres")
