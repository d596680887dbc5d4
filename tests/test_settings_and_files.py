"""Submitted settings, number parsing, column files, matrices and training options."""

from __future__ import annotations

import datetime
import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import lodestar
from conftest import assert_same_rows, sf_dir
from lodestar.functions.fields import parse_finite_double, parse_signed_integer, strip_ascii_space
from lodestar.ml.regression import GradientDescentRegressor
from lodestar.plans import housing, listings, reviews
from lodestar.sources.csv import read_column, write_column
from lodestar.sources.lines import read_lines


@pytest.mark.parametrize("start", [
    "from lodestar.session import build_session; build_session()",
    "import sys, lodestar.__main__ as m; m.resolve = lambda job: lambda spark, path: spark.range(1); m.main(['x.y', '.'])",
])
def test_submitted_settings_survive(start):
    submitted = {"spark.master": "local[3]", "spark.sql.shuffle.partitions": "37",
                 "spark.sql.session.timeZone": "Asia/Tokyo", "spark.app.name": "nightly", "spark.ui.enabled": "false"}
    options = " ".join(f"--conf {key}={value}" for key, value in submitted.items())
    show = ("from pyspark.sql import SparkSession; s = SparkSession.getActiveSession(); "
            f"print('\\nFOUND', [s.conf.get(k) for k in {list(submitted)!r}], s.conf.get('spark.sql.execution.arrow.pyspark.enabled'))")
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": f"{options} pyspark-shell", "PYTHONPATH": str(Path(lodestar.__file__).parent.parent)}
    run = subprocess.run([sys.executable, "-c", f"{start}; {show}"], env=env, capture_output=True, text=True, timeout=180)
    assert f"FOUND {list(submitted.values())} true" in run.stdout, run.stderr[-2000:]


def test_only_the_very_ends_are_trimmed_and_matched(spark):
    values = ["12", "12\n", "12\r", " 12", "+7", "1.0", "a b ", "a b\u0085", "\ta\x0b"]
    found = spark.createDataFrame([(v,) for v in values], "v string").select(
        parse_signed_integer(F.col("v")), strip_ascii_space(F.col("v"))).collect()
    assert [r[0] for r in found] == [12, None, None, None, 7, None, None, None, None]
    assert [r[1] for r in found] == ["12", "12", "12", "12", "+7", "1.0", "a b ", "a b\u0085", "a"]


def test_numbers_are_checked_before_casting(spark):
    texts = ["1.5", " -2e3 ", ".5", "3.", "1.0d", "2f", "nan", "Infinity", "1e999", "0x1p3", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_finite_double(F.col("t"))).collect()
    assert [r[0] for r in found] == [1.5, -2000.0, 0.5, 3.0] + [None] * 8


def test_column_files_keep_nulls_at_their_ends(spark, tmp_path):
    # several part files end in one or more nulls, some hold nothing else
    values = [None if i % 10 in (7, 8, 9) or 40 <= i < 60 else i / 4 for i in range(100)]
    table = spark.createDataFrame(list(enumerate(values)), "pos bigint, value double")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "10")
    try:
        write_column(table, "value", "pos", str(tmp_path / "column"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert len(list((tmp_path / "column").glob("part-*"))) > 5
    found = read_column(spark, str(tmp_path / "column"), "value").orderBy("pos").collect()
    assert [tuple(r) for r in found] == list(enumerate(values))


def test_text_files_are_split_at_line_feeds_only(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "a.csv").write_bytes("id,name,price,b,c,d,e,f,g\n1,é,100,b,c,d,e,f,g\r\n\n".encode())
    (folder / "b.csv").write_bytes(b"2,x\ry,300,b,c,d,e,f,g")
    assert read_lines(spark, str(folder)).count() == 4
    assert [tuple(r) for r in listings.text_file_moments(spark, str(folder)).collect()] == [(2, 200.0, 10000.0)]


@pytest.mark.parametrize("job,long", [(reviews.review_tfidf_csv, reviews.review_tfidf_long),
                                      (reviews.documents_tfidf_matrix, reviews.documents_tfidf_long)])
def test_matrix_cells_are_the_long_form(spark, tmp_path, job, long):
    path = str(tmp_path / "matrix")
    found = {r.doc_id: r.scores for r in job(spark, sf_dir(), path).collect()}
    entries = long(spark, sf_dir()).collect()
    terms = sorted({r.term for r in entries})
    expected = {}
    for r in entries:
        expected.setdefault(r.doc_id, [0.0] * len(terms))[terms.index(r.term)] = r.tf_idf
    assert found == expected
    if job is reviews.review_tfidf_csv:
        header = ",".join(["doc_id", *("t_" + term for term in terms)])
        assert all(f.read_text().splitlines()[0] == header for f in Path(path).glob("part-*"))
    else:
        assert spark.read.parquet(path).columns == ["doc_id", *("t_" + term for term in terms)]


def test_workflow_writes_its_metrics(spark, tmp_path):
    predictions = housing.housing_regression_workflow(spark, sf_dir(), str(tmp_path / "run"))
    metrics = spark.read.parquet(str(tmp_path / "run" / "metrics")).first()
    assert metrics["n"] == predictions.count() and metrics["mse"] > 0 and metrics["r2"] < 1


def test_vectors_of_several_lengths_need_a_choice(spark):
    points = spark.createDataFrame([([1.0, 2.0], 3.0), ([2.0, 1.0], 4.0), ([1.0], 1.0), (None, 1.0)],
                                   "features array<double>, label double")
    with pytest.raises(ValueError, match=r"1 \(1 rows\), 2 \(2 rows\)"):
        GradientDescentRegressor().fit(points)
    assert len(GradientDescentRegressor(numFeatures=2).fit(points).getWeights()) == 2
    assert len(GradientDescentRegressor().fit(points.where("size(features) = 2")).getWeights()) == 2


def test_training_starts_from_given_weights(spark):
    points = spark.createDataFrame([([1.0], 3.0), ([2.0], 5.0)], "features array<double>, label double")
    start = GradientDescentRegressor(stepSize=0.1, numIterations=1, initialWeights=[2.0, 0.5]).fit(points)
    assert (start.getWeights(), start.getBias()) == ([2.0], 0.5)
    # one step: the errors are -0.5 and -0.5, so the gradient is (-0.75, -0.5)
    step = GradientDescentRegressor(stepSize=0.1, numIterations=2, initialWeights=[2.0, 0.5]).fit(points)
    assert step.getWeights() == pytest.approx([2.075]) and step.getBias() == pytest.approx(0.55)
    with pytest.raises(ValueError, match="2 values"):
        GradientDescentRegressor(initialWeights=[1.0]).fit(points)


def test_price_moments_by_room_type_by_hand(spark, tmp_path):
    lines = ["1,a,Private room,10,x,x,x,x,x,x", "2,b,Private room, 30 ,x,x,x,x,x,x", "3,c,Shared room,-5,x,x,x,x,x,x",
             "4,d,Shared room,12.5,x,x,x,x,x,x", "7,x,x,x,x,x,x", "room_type,price,x,x,x,x,x,x"]
    spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "file_name string, line_no bigint, value string").write.parquet(
        str(tmp_path / "listing_lines.parquet"))
    found = listings.price_moments_by_room_type(spark, str(tmp_path))
    assert_same_rows([tuple(r) for r in found.collect()], [("Private room", 2, 20.0, 100.0), ("Shared room", 1, -5.0, 0.0), (None, 1, 7.0, 0.0)])


def test_matrix_files_take_the_current_reviews_from_one_pass(spark, tmp_path, monkeypatch):
    day = datetime.datetime(2024, 1, 1)
    rows = [(1, 1, 5, "old words", day, day), (1, 1, 5, "a b", day, day + datetime.timedelta(1)), (2, 1, None, None, day, day),
            (3, 1, 4, "", day, day), (3, 1, 4, "", day, day), (4, 1, 4, "b", day, day)]
    spark.createDataFrame(rows, reviews.REVIEW_SCHEMA).write.parquet(str(tmp_path / "reviews.parquet"))
    plans, write = [], reviews.write_csv
    monkeypatch.setattr(reviews, "write_csv", lambda df, path: (
        plans.append(df._jdf.queryExecution().executedPlan().toString()), write(df, path)))
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    found = {r.doc_id: [score != 0 for score in r.scores] for r in reviews.review_tfidf_csv(spark, str(tmp_path)).collect()}
    assert found == {1: [False, True, True], 3: [True, False, False], 4: [False, False, True]}  # terms "", a, b
    assert "InMemoryTableScan" in plans[0]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept
