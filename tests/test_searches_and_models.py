"""Joins by time, place and similarity, mergeable quantiles and house-value models against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from lodestar.operators.asof import latest_before
from lodestar.operators.nearest import _with_reach, nearest_points
from lodestar.operators.positions import store_row_ids
from lodestar.plans import house_values, housing, reviews
from lodestar.plans.reviews import REVIEW_SCHEMA, upsert_review_versions
from lodestar.streaming.alarms import stream_rating_alarms


def test_latest_version_before_a_time_with_ties_and_gaps(spark):
    start, draw = dt.datetime(2020, 1, 1), random.Random(1)
    at = lambda: start + dt.timedelta(hours=draw.randint(0, 900))
    versions = [(draw.choice("ab"), at(), i) for i in range(40)]
    versions += [("a", versions[0][1], 100), (None, at(), 101), ("b", None, 102)]
    rows = [(i, draw.choice("aaabc"), at()) for i in range(300)] + [(900, None, at()), (901, "a", None),
                                                                    (902, versions[0][0], versions[0][1])]
    left = spark.createDataFrame(rows, "row int, key string, time timestamp")
    right = spark.createDataFrame(versions, "key string, saved timestamp, version int")
    found = {r.row: r.version for r in latest_before(left, "time", right, "saved", "key", "version", ["version"]).collect()}
    for row, key, time in rows:
        fitting = [(saved, v) for k, saved, v in versions if k == key and k and saved and time and saved <= time]
        assert found[row] == (max(fitting)[1] if fitting else None)
    assert len(found) == len(rows)


def test_nearest_points_across_borders_poles_and_the_date_line(spark):
    draw = np.random.default_rng(4)
    spots = [(float(a), float(o)) for a, o in zip(draw.uniform(-90, 90, 150), draw.uniform(-180, 180, 150))]
    spots += [(0.0, 179.999), (0.0, -179.999), (89.999, 10.0), (89.999, -170.0), (10.0, 20.0), (float("nan"), 1.0), (None, 2.0)]
    spots += [(37.0, -122.0)] * 30 + [(37.001 + i / 5000, -122.0) for i in range(40)]
    table = spark.createDataFrame([(i, *spot) for i, spot in enumerate(spots)], "id bigint, lat double, lon double")
    found = {}
    for row in nearest_points(table, table.where("id % 3 > 0"), 5).collect():
        found.setdefault(row.id, []).append((row.metres, row.point))

    def metres(a, b):
        (a1, o1), (a2, o2) = ([math.radians(x) for x in spot] for spot in (a, b))
        half = math.sin((a2 - a1) / 2) ** 2 + math.cos(a1) * math.cos(a2) * math.sin((o2 - o1) / 2) ** 2
        return round(2 * 6_371_000 * math.asin(min(1, math.sqrt(half))))

    usable = {i: spot for i, spot in enumerate(spots) if spot[0] is not None and not math.isnan(spot[0])}
    assert found.keys() == usable.keys()
    for i, spot in usable.items():
        assert sorted(found[i]) == sorted((metres(spot, other), j) for j, other in usable.items() if j % 3 and j != i)[:5]
    few = nearest_points(table.limit(3), table.limit(3), 5)
    assert few.count() == 6 and nearest_points(table.limit(0), table, 5).count() == 0


def test_nearest_points_search_no_farther_than_the_density_asks(spark):
    dense = [(i, 50 + i // 20 / 10_000, 1 + i % 20 / 10_000) for i in range(400)]  # about 10 m apart
    spots = spark.createDataFrame([*dense, (900, -30.0, 1.0)], "point bigint, lat double, lon double")
    found = {(r.lat, r.lon): r.radius for r in _with_reach(spots.drop("point"), spots, 6).collect()}
    assert len(found) == 401 and found.pop((-30.0, 1.0)) > 1_000_000
    assert max(found.values()) <= 256


def test_stored_ids_stay_and_tell_equal_rows_apart(spark, tmp_path):
    rows = spark.createDataFrame([("same",)] * 50 + [(None,)], "text string").repartition(7)
    stored = store_row_ids(rows, f"{tmp_path}/rows", "doc_id")
    first = sorted(map(tuple, stored.collect()), key=str)
    assert len({row[1] for row in first}) == 51 and sorted(map(tuple, stored.repartition(3).collect()), key=str) == first


def test_late_versions_split_their_period(spark, tmp_path):
    day = lambda d: dt.datetime(2020, 1, d)
    row = lambda d, text: (1, 5, 3, text, day(1), day(d))
    feed = lambda *rows: spark.createDataFrame(rows, REVIEW_SCHEMA)
    upsert_review_versions(spark, f"{tmp_path}/h", feed(row(1, "a"), row(9, "c"), row(9, "b")))
    spark.createDataFrame([row(4, "late"), row(1, "a")], REVIEW_SCHEMA).write.parquet(f"{tmp_path}/reviews.parquet")
    history = reviews.review_history(spark, str(tmp_path), f"{tmp_path}/h").orderBy("valid_from").collect()
    assert [(r.review, r.valid_from, r.valid_to) for r in history] == [
        ("a", day(1), day(4)), ("late", day(4), day(9)), ("c", day(9), None)]


def test_alarms_come_and_go_with_late_reviews(spark, tmp_path):
    day = lambda d: dt.datetime(2020, 1, 1) + dt.timedelta(days=d)
    review = lambda i, hotel, d, stars, seen: (i, hotel, stars, f"text {i}", day(d), day(seen))
    batches = [
        [review(i, 1, i % 20, 5, 40) for i in range(12)] + [review(100 + i, 1, 45, 3, 46) for i in range(10)],
        [review(200 + i, 2, i % 5, 4, 50) for i in range(10)],
        [review(100 + i, 1, 45, 5, 60) for i in range(10)],   # edits that withdraw the alarm
        [review(300 + i, 2, 35, 3, 61) for i in range(10)]]   # a fall of exactly one star
    seen = []
    for number, rows in enumerate(batches):
        spark.createDataFrame(rows, REVIEW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/reviews.parquet")
        found = stream_rating_alarms(spark, f"{tmp_path}/in", f"{tmp_path}/work").collect()
        seen.append({(r.hotel_id, (r.day - dt.date(2020, 1, 1)).days, r.recent_mean, r.earlier_mean) for r in found})
    assert seen == [{(1, 45, 3.0, 5.0)}, {(1, 45, 3.0, 5.0)}, set(), {(2, 35, 3.0, 4.0)}]


def test_least_squares_match_a_direct_solution(spark, tmp_path):
    found = {r.column_name: r for r in house_values.housing_least_squares(spark, sf_dir("sf0.01")).collect()}
    rows = np.array([tuple(r)[1:] for r in housing.complete(housing.read_housing(spark, sf_dir("sf0.01"))).collect()])
    x, y = np.c_[rows[:, :-1], np.ones(len(rows))], rows[:, -1]
    b = np.linalg.lstsq(x, y, rcond=None)[0]
    errors = np.sqrt(((y - x @ b) ** 2).sum() / (len(y) - 9) * np.diag(np.linalg.inv(x.T @ x)))
    for name, coefficient, error in zip([*housing.FEATURES, "intercept"], b, errors):
        assert found[name][1:] == pytest.approx((coefficient, error, coefficient / error), rel=1e-6)
    few = housing.read_housing(spark, sf_dir()).limit(9)
    few.write.parquet(f"{tmp_path}/housing.parquet")
    assert {r[1:] for r in house_values.housing_least_squares(spark, str(tmp_path)).collect()} == {(None, None, None)}


def test_boosted_trees_beat_the_linear_model(spark, tmp_path):
    data = sf_dir("sf0.01")
    found = house_values.housing_boosted_trees(spark, data, f"{tmp_path}/trees")
    linear = housing.housing_workflow_metrics(spark, data).first()
    trees = spark.read.parquet(f"{tmp_path}/trees/metrics").first()
    assert found.count() == trees.n == linear.n and trees.mse < linear.mse
    assert found.where(F.col("prediction").isNull() | F.isnan("prediction")).isEmpty()
