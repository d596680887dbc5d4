"""Typed listings, step-size search, rating backtest and the train part, against plain Python."""

from __future__ import annotations

import datetime
import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from lodestar.operators import tfidf as T
from lodestar.operators.splits import in_train_part, train_test_split
from lodestar.operators.store import read_current
from lodestar.plans import listings, models, reviews


def seeded(key) -> int:
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:15], 16)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 1000])
def test_train_part_is_found_without_moving_rows(spark, size):
    rows = spark.range(size).toDF("k")
    found = {r.k for r in rows.where(in_train_part(rows, "k")).collect()}
    assert found == {r.k for r in train_test_split(rows, "k").where("split = 'train'").collect()}
    assert found == set(sorted(range(size), key=seeded)[:math.floor(0.75 * size)])


def test_listing_table_by_hand(spark, tmp_path):
    tail = "7,Ann,North,Old Town,52.5,-1.25,Private room,-80,2,9,2019-05-31,.5,1,365"
    lines = ["id,name,host_id,host_name,area_group,area,latitude,longitude,room_type,price,minimum_nights,"
             "number_of_reviews,last_review,reviews_per_month,host_listings_count,availability_365",
             f' 1,"Nice, quiet ""flat""",{tail}\r', f"2,,{tail}", f"3,a,b,{tail.replace('2019-05-31', '2019-02-30')}",
             f"x,name,{tail}", f"4,{tail}", "", f"5,name,{tail.replace('-80', '80.0')}"]
    rows = [("f", i, v) for i, v in enumerate(lines)]
    spark.createDataFrame(rows + rows[:3], "file_name string, line_no bigint, value string").write.parquet(
        str(tmp_path / "listing_lines.parquet"))
    store = str(tmp_path / "store")
    for _ in range(2):  # loading again changes nothing
        found = listings.listing_table_load(spark, str(tmp_path), store).orderBy("line_no").collect()
        day = datetime.date(2019, 5, 31)
        rest = (7, "Ann", "North", "Old Town", 52.5, -1.25, "Private room", -80, 2, 9)
        assert [tuple(r) for r in found] == [
            ("f", 1, 1, 'Nice, quiet ""flat""', *rest, day, None, 1, 365), ("f", 2, 2, "", *rest, day, None, 1, 365),
            ("f", 3, 3, "a,b", *rest, None, None, 1, 365)]
    rejected = read_current(spark, f"{store}/rejected").select("line_no").distinct().collect()
    assert sorted(r.line_no for r in rejected) == [0, 4, 5, 6, 7]


def descend(x, y, step, start=None):
    theta = np.zeros(x.shape[1])
    for i in range(999):
        theta -= step / 2 ** (i // 100) / len(x) * (x.T @ (x @ theta - y))
    return theta


def test_step_size_search_matches_separate_fits(spark, tmp_path):
    found = models.regressor_step_size_search(spark, sf_dir(), str(tmp_path / "model")).collect()
    points = [r for r in spark.read.parquet(f"{sf_dir()}/training_points.parquet").collect()
              if r.features and len(r.features) == 4 and r.label is not None
              and all(v is not None and math.isfinite(v) for v in r.features)]
    x, y = np.array([[*r.features, 1.0] for r in points]), np.array([r.label for r in points])
    fold = np.array([seeded(r.point_id) % 3 for r in points])
    expected = {}
    for step in (0.001, 0.01, 0.1, 1.0):
        fits = [(k, descend(x[fold != k], y[fold != k], step)) for k in range(3)]
        expected[step] = np.mean([np.mean((y[fold == k] - x[fold == k] @ theta) ** 2) for k, theta in fits])
    assert {r.step_size: r.mean_mse for r in found} == pytest.approx(expected, rel=1e-7)
    assert [r.step_size for r in found if r.best] == [min(expected, key=expected.get)]


def test_backtest_learns_from_train_documents_only(spark, tmp_path):
    path = str(tmp_path / "run")
    found = {r.doc_id: r for r in reviews.review_rating_backtest(spark, sf_dir(), path).collect()}
    docs = reviews.review_corpus(spark, sf_dir(), keep=["rating"]).where("rating is not null")
    ids = sorted((r.doc_id for r in docs.select("doc_id").collect()), key=lambda k: (seeded(k), k))
    train = set(ids[:math.floor(0.75 * len(ids))])
    assert set(found) == set(ids) - train
    learned = docs.where(F.col("doc_id").isin(*train))
    vocabulary = {r.term: r.idf for r in T.vocabulary(learned).collect()}
    place = {term: i for i, term in enumerate(sorted(vocabulary))}
    tokens = {r.doc_id: r.tokens or [] for r in T.with_tokens(docs).collect()}
    rating = {r.doc_id: r.rating for r in docs.collect()}
    x = np.zeros((len(ids), len(place) + 1))
    x[:, -1] = 1
    for row, doc in zip(x, ids):
        for term in tokens.get(doc, []):
            if term in place:
                row[place[term]] += vocabulary[term] / len(tokens[doc])
    y = np.array([rating[doc] for doc in ids], float)
    theta = descend(x[:len(train)], y[:len(train)], 1.0)
    assert [found[doc].prediction for doc in ids[len(train):]] == pytest.approx(list(x[len(train):] @ theta), rel=1e-7)
    metrics = spark.read.parquet(f"{path}/metrics").first()
    assert metrics.n == len(found) and metrics.mse == pytest.approx(np.mean((y - x @ theta)[len(train):] ** 2))
