"""Hand-checkable cases, the classic estimator scenarios and properties of the operators."""

from __future__ import annotations

import contextlib
import io
import math
import os
import tempfile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from lodestar.ml.descent import full_batch_descent, minibatch_update
from lodestar.ml.gram import gram
from lodestar.ml.regression import GradientDescentRegressor, LinearModel
from lodestar.operators import tfidf as T
from lodestar.operators.listings import rejected_lines, valid_lines
from lodestar.operators.metrics import regression_metrics
from lodestar.operators.moments import merge_moments, moments
from lodestar.operators.positions import assign_positions
from lodestar.operators.scaling import fit_standardizer
from lodestar.operators.store import read_current
from lodestar.plans.listings import upsert_file_summaries
from lodestar.sources.csv import read_column, read_csv, write_column, write_csv


def scratch(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"lodestar-{prefix}-")


# --- dirty lines and moments -------------------------------------------------------


def test_dirty_lines_parse_and_moments(spark):
    lines = ["name,price,b,c,d,e,f,g", "a,100,b,c,d,e,f,g", '"x, y",250,b,c,d,e,f,g',
             "a,-50,,,,,,", "a,12.5,b,c,d,e,f,g", "too,short", "  a,+7,b,c,d,e,f,g\t\r"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    prices = sorted(r["price"] for r in valid_lines(df).collect())
    assert prices == [-50, 7, 100, 250]
    reasons = {r["value"]: r["reason"] for r in rejected_lines(df).collect()}
    assert reasons == {"name,price,b,c,d,e,f,g": "bad_price", "a,12.5,b,c,d,e,f,g": "bad_price",
                       "too,short": "too_few_fields"}
    three = df.where(~F.col("value").contains("+7"))
    row = moments(valid_lines(three), "price").first()
    assert (row["n"], row["mean"], row["variance"]) == (3, 100.0, 15000.0)


def test_merge_is_pooled_not_sequential(spark):
    summaries = spark.createDataFrame([(3, 2.0, 2 / 3), (3, 8.0, 2 / 3)], "n bigint, mean double, variance double")
    row = merge_moments(summaries).first()
    assert row["n"] == 6 and row["mean"] == pytest.approx(5.0)
    assert row["variance"] == pytest.approx(29 / 3)


def test_empty_input_gives_zero_and_nulls(spark):
    empty = spark.createDataFrame([], "n bigint, mean double, variance double")
    row = merge_moments(empty).first()
    assert (row["n"], row["mean"], row["variance"]) == (0, None, None)
    row = moments(spark.createDataFrame([], "price bigint"), "price").first()
    assert (row["n"], row["mean"], row["variance"]) == (0, None, None)


def test_variance_is_stable_near_large_values(spark):
    df = spark.createDataFrame([(1e9 + k,) for k in (1, 2, 3)], "x double")
    assert moments(df, "x").first()["variance"] == pytest.approx(2 / 3, rel=1e-9)


@settings(max_examples=8, deadline=None)
@given(values=st.lists(st.integers(-1000, 1000), min_size=1, max_size=40),
       chunks=st.integers(1, 6))
def test_merged_moments_equal_direct_moments(spark, values, chunks):
    rows = [(i % chunks, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "chunk int, x bigint")
    merged = merge_moments(moments(df, "x", by=["chunk"])).first()
    assert merged["n"] == len(values)
    assert merged["mean"] == pytest.approx(np.mean(values), abs=1e-9)
    assert merged["variance"] == pytest.approx(np.var(values), rel=1e-9, abs=1e-9)


# --- text ------------------------------------------------------------------------------


def test_small_corpus_tfidf(spark):
    docs = spark.createDataFrame(
        [(1, "Nice hotel, nice  ROOM!"), (2, "Hotel wasn't clean"), (3, "?!"), (4, None), (5, "Café hotel")],
        "doc_id bigint, text string")
    got = {(r["doc_id"], r["term"]): round(r["tf_idf"], 6) for r in T.tfidf_long(docs).collect()}
    assert got == {(1, "hotel"): 0.126874, (1, "nice"): 0.799744, (1, "room"): 0.399872,
                   (2, "clean"): 0.533163, (2, "hotel"): 0.169166, (2, "wasnt"): 0.533163,
                   (3, ""): 1.599488, (5, "caf"): 0.799744, (5, "hotel"): 0.253749}
    only = {(r["doc_id"], r["term"]): round(r["tf_idf"], 6) for r in T.tfidf_long(docs, k=1).collect()}
    assert only == {(1, "hotel"): 0.126874, (2, "hotel"): 0.169166, (5, "hotel"): 0.253749}


def test_cleaning_is_idempotent_and_ascii(spark):
    # Made-up text with accents, tabs, emoji and HTML entities.
    texts = ["  Ünïcode\tTEXT &amp; more  ", "a\r\nb", "😀", "", None, "it’s  fine"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    once = T.cleaned(df)
    twice = T.cleaned(once.select("doc_id", F.col("clean_text").alias("text")))
    a = {r["doc_id"]: r["clean_text"] for r in once.collect()}
    assert a == {r["doc_id"]: r["clean_text"] for r in twice.collect()}
    assert a[0] == "ncode text amp more" and a[1] == "a b" and a[2] == "" and a[4] is None
    assert a[5] == "its fine"


def test_term_rank_is_consecutive_across_partitions(spark):
    df = spark.createDataFrame([(f"t{i % 37}", (i * 7) % 11) for i in range(500)], "term string, df bigint")
    freq = df.groupBy("term").agg(F.sum("df").alias("df")).repartition(5)
    ranked = sorted((r["df_rank"], r["df"], r["term"]) for r in T.rank_terms(freq).collect())
    assert [r[0] for r in ranked] == list(range(1, 38))
    assert ranked == sorted(ranked, key=lambda r: (-r[1], r[2]))


# --- positions and splits --------------------------------------------------------------


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_positions_do_not_depend_on_partitioning(spark, parts):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1009).alias("k")).repartition(parts)
    pos = {r["k"]: r["pos"] for r in assign_positions(df, ["k"], "pos", num_partitions=4).collect()}
    assert pos == {k: i for i, k in enumerate(sorted(pos))}


# --- scaling and metrics ---------------------------------------------------------------------


def test_scaler_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 4.0), (2.0, 4.0), (3.0, 4.0)], "a double, c double")
    scaler = fit_standardizer(df, ["a", "c"])
    assert scaler.means == {"a": 2.0, "c": 4.0} and scaler.scales == {"a": 1.0, "c": 1.0}
    z = scaler.transform(df, ["a", "c"]).collect()
    assert [r["z_a"] for r in z] == [-1.0, 0.0, 1.0] and [r["z_c"] for r in z] == [0.0, 0.0, 0.0]
    back = scaler.transform(df, ["c"]).select(scaler.inverse(F.col("z_c"), "c").alias("c")).collect()
    assert [r["c"] for r in back] == [4.0, 4.0, 4.0]


def test_metrics_are_centered_r2(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 4.0), (4.0, 5.0)], "y double, p double")
    row = regression_metrics(df, "y", "p").first()
    assert row["n"] == 4 and row["mse"] == pytest.approx(1.0) and row["r2"] == pytest.approx(0.2)


# --- descent -------------------------------------------------------------------------------------


def _xy(spark, rows):
    return spark.createDataFrame([([x, 1.0], y) for x, y in rows], "x array<double>, y double")


def test_full_batch_step(spark):
    stats = gram(_xy(spark, [(1.0, 3.0), (2.0, 5.0)]), "x", "y", 2)
    assert list((stats.xx @ np.zeros(2) - stats.xy) / stats.n) == [-6.5, -4.0]
    theta = full_batch_descent(stats, np.zeros(2), 0.1, 2)
    assert theta == pytest.approx([0.65, 0.4])


def test_minibatch_step(spark):
    stats = gram(_xy(spark, [(1.0, 3.0), (2.0, 5.0), (1.0, 3.0), (2.0, 5.0)]), "x", "y", 2)
    theta = -minibatch_update(stats, np.zeros(2), 0.1, 4)
    assert theta == pytest.approx([1.3, 0.8])


def test_wide_and_flat_gram_agree(spark):
    rng = np.random.default_rng(7)
    rows = [(list(map(float, rng.random(20))) + [1.0], float(rng.random())) for _ in range(300)]
    df = spark.createDataFrame(rows, "x array<double>, y double").repartition(3)
    wide = gram(df, "x", "y", 21)
    xs = np.array([r[0] for r in rows])
    ys = np.array([r[1] for r in rows])
    assert wide.n == 300
    assert np.allclose(wide.xx, xs.T @ xs) and np.allclose(wide.xy, xs.T @ ys)


def test_descent_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(float(a), float(b), float(0.8 * a - 0.3 * b + 1.6 + rng.uniform(-0.05, 0.05)))
            for a, b in rng.random((200, 2))]
    df = spark.createDataFrame([(Vectors.dense([a, b]), y) for a, b, y in rows], ["features", "label"])
    model = GradientDescentRegressor(stepSize=1.0, numIterations=50).fit(df)
    theta = np.zeros(3)
    xs = np.array([[a, b, 1.0] for a, b, _ in rows])
    ys = np.array([y for *_, y in rows])
    for i in range(1, 50):
        theta -= (1.0 / 2 ** ((i - 1) // 100)) * xs.T @ (xs @ theta - ys) / len(ys)
    assert model.getWeights() + [model.getBias()] == pytest.approx(list(theta), abs=1e-12)


# --- the estimator and model as pipeline stages -------------------------------------------


def test_scoring_fixed_model(spark):
    df = spark.createDataFrame([(Vectors.dense([5.2, -1.2]),), (Vectors.dense([1.8, 2.1]),)], ["features"])
    out = LinearModel(weights=[0.8, -0.3], bias=1.6).transform(df).collect()
    assert [r["prediction"] for r in out] == pytest.approx([6.12, 2.41], abs=1e-4)
    assert len(out) == 2


def test_recovers_planted_coefficients(spark):
    rng = np.random.default_rng(11)
    pts = rng.random((1000, 2))
    rows = [(Vectors.dense(p), float(0.8 * p[0] - 0.3 * p[1] + 1.6 + rng.uniform(-0.05, 0.05))) for p in pts]
    model = GradientDescentRegressor(stepSize=1.0, numIterations=1000).fit(
        spark.createDataFrame(rows, ["features", "label"]))
    assert model.getWeights() == pytest.approx([0.8, -0.3], abs=1e-2)
    assert model.getBias() == pytest.approx(1.6, abs=1e-2)


def test_pipeline_model_reload_keeps_everything(spark):
    rows = [(Vectors.dense([float(i % 7), float(i % 5)]), float(i % 3)) for i in range(60)]
    df = spark.createDataFrame(rows, ["x", "y"])
    stage = GradientDescentRegressor(stepSize=0.01, numIterations=20, featuresCol="x", labelCol="y",
                                     predictionCol="y_hat")
    fitted = Pipeline(stages=[stage]).fit(df)
    path = os.path.join(scratch("model"), "m")
    fitted.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a, b = fitted.stages[0], again.stages[0]
    assert (a.uid, a.getWeights(), a.getBias()) == (b.uid, b.getWeights(), b.getBias())
    assert (b.getFeaturesCol(), b.getLabelCol(), b.getPredictionCol()) == ("x", "y", "y_hat")
    assert [r["y_hat"] for r in again.transform(df).collect()] == [r["y_hat"] for r in fitted.transform(df).collect()]
    assert "y" in again.transform(df).columns


def test_estimator_reload_keeps_settings_and_trains(spark):
    path = os.path.join(scratch("estimator"), "p")
    Pipeline(stages=[GradientDescentRegressor(stepSize=0.5, numIterations=30)]).write().overwrite().save(path)
    est = Pipeline.load(path).getStages()[0]
    assert (est.getStepSize(), est.getNumIterations()) == (0.5, 30)
    df = spark.createDataFrame([(Vectors.dense([1.0]), 3.0), (Vectors.dense([2.0]), 5.0)], ["features", "label"])
    first = est.fit(df)
    assert est.fit(df).getWeights() == first.getWeights()  # fitting changes no state


def test_stage_rejects_bad_columns(spark):
    df = spark.createDataFrame([("a", 1.0)], "features string, label double")
    with pytest.raises(TypeError):
        GradientDescentRegressor().fit(df)
    df = spark.createDataFrame([([1.0], "x")], "features array<double>, label string")
    with pytest.raises(TypeError):
        GradientDescentRegressor().fit(df)


def test_divergence_raises(spark):
    df = spark.createDataFrame([([100.0], 1.0), ([200.0], 2.0)], "features array<double>, label double")
    with pytest.raises(ArithmeticError):
        GradientDescentRegressor(stepSize=10.0, numIterations=200).fit(df)


def test_sql_function_matches_transform(spark):
    model = LinearModel(weights=[0.5, -2.0, 1.0, 0.25], bias=0.1)
    name = model.register(spark, "unit_model")
    df = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0],), ([1.0, None, 3.0, 4.0],), ([1.0],), (None,),
                                ([float("nan"), 1.0, 1.0, 1.0],)], "features array<double>")
    via_sql = [r[0] for r in df.select(F.expr(f"{name}(features)")).collect()]
    via_model = [r["prediction"] for r in model.transform(df).collect()]
    assert via_sql[:4] == via_model[:4] == [pytest.approx(0.5 - 4 + 3 + 1 + 0.1), None, None, None]
    assert math.isnan(via_sql[4]) and math.isnan(via_model[4])


# --- files and stored tables -------------------------------------------------------------


def test_csv_round_trip_keeps_text(spark):
    # Made-up strings with quotes, separators, line breaks and outer spaces.
    texts = ['a "q", b\r\nnext\rcr\ttab  ', "", None, " lead", '"', '""', "é😀\n"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id bigint, t string")
    path = os.path.join(scratch("csv"), "out")
    write_csv(df, path)
    back = {r["id"]: r["t"] for r in read_csv(spark, path, "id bigint, t string", multiline=True).collect()}
    assert back == dict(enumerate(texts))


def test_column_round_trip_keeps_order_and_nulls(spark):
    df = spark.createDataFrame([(i, None if i % 5 == 0 else i / 3) for i in range(50)], "k int, v double")
    path = os.path.join(scratch("column"), "out")
    write_column(df.repartition(4), "v", "k", path)
    back = sorted((r["pos"], r["v"]) for r in read_column(spark, path, "v").collect())
    assert back == [(i, None if i % 5 == 0 else i / 3) for i in range(50)]


def test_reloaded_file_replaces_its_summary(spark):
    lines = spark.createDataFrame(
        [("f1", 0, "a,b,c,d,e,10,g,h,i,j,k,l"), ("f1", 1, "a,b,c,d,e,20,g,h,i,j,k,l"),
         ("f2", 0, "a,b,c,d,e,5,g,h,i,j,k,l")], "file_name string, line_no bigint, value string")
    store = os.path.join(scratch("store"), "summaries")
    upsert_file_summaries(spark, store, lines)
    upsert_file_summaries(spark, store, lines.where("file_name = 'f1'"))
    upsert_file_summaries(spark, store, lines)
    got = {r["file_name"]: (r["n"], r["mean"]) for r in read_current(spark, store).collect()}
    assert got == {"f1": (2, 15.0), "f2": (1, 5.0)}


def test_idf_is_negative_for_a_term_in_every_document(spark):
    docs = spark.createDataFrame([(1, "the cat"), (2, "the dog"), (3, "the end")], "doc_id bigint, text string")
    vocab = {r["term"]: r["idf"] for r in T.vocabulary(docs).collect()}
    assert vocab["the"] == pytest.approx(math.log(3 / 3.01)) and vocab["the"] < 0
    assert vocab["cat"] == pytest.approx(math.log(3 / 1.01))


def test_vocabulary_ties_break_by_term(spark):
    docs = spark.createDataFrame([(1, "b a c"), (2, "c b a")], "doc_id bigint, text string")
    assert [r["term"] for r in T.top_terms(T.document_frequency(docs), 2).collect()] == ["a", "b"]


def test_terms_of_a_document_are_merged_over_its_rows_and_batches(spark):
    texts = [(None if i % 9 == 0 else i % 23, None if i % 11 == 0 else "" if i % 7 == 0 else f"A{i % 13} b, c{i % 29} a{i % 13}")
             for i in range(300)] + [(99, None)]
    want = {}
    for i, text in texts:
        if text is not None:
            want.setdefault(i, set()).update(text.lower().replace(",", "").split(" "))
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    try:
        for size in ("1", "7", before):
            spark.conf.set(setting, size)
            merged = T.document_terms(docs)
            assert sorted((str(r.doc_id), sorted(r.terms)) for r in merged.collect()) == sorted(
                (str(i), sorted(terms)) for i, terms in want.items())
    finally:
        spark.conf.set(setting, before)
    plan = merged._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange") == 1 and "Generate" not in plan  # one text for a document is shuffled, not its terms
    assert T.document_terms(docs.where("doc_id = 99")).collect() == []


def test_copy_keeps_uid_and_applies_extra_params():
    est = GradientDescentRegressor(stepSize=0.5)
    twin = est.copy({est.stepSize: 2.0})
    assert twin.uid == est.uid and twin.getStepSize() == 2.0 and est.getStepSize() == 0.5


def test_csv_types_can_be_inferred(spark):
    df = spark.createDataFrame([(1, 2.5, "x"), (2, 3.5, "y")], "a int, b double, c string")
    path = os.path.join(scratch("infer"), "out")
    write_csv(df, path)
    back = read_csv(spark, path)
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["int", "double", "string"]


def test_hot_keys_are_combined_before_the_shuffle(spark):
    # Made-up feed: one review id delivered 3,000 times (a third of the rows),
    # one hotel holding a third of the reviews.
    from lodestar.operators.dedup import current_reviews

    hot = [(1, 7, 3, "same text", 1000, 1000 + (i % 5)) for i in range(3000)]
    rest = [(i, 7 if i % 3 == 0 else i % 50, i % 5 + 1, f"text {i}", 1000, 2000) for i in range(2, 6002)]
    rows = hot + rest
    df = spark.createDataFrame(rows, "review_id bigint, hotel_id bigint, rating int, review string, "
                                     "p bigint, ingested bigint").selectExpr(
        "review_id", "hotel_id", "rating", "review", "timestamp_seconds(p) AS posted_at",
        "timestamp_seconds(ingested) AS ingested_at").repartition(6)
    cur = current_reviews(df)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        cur.explain()
    assert "partial_max" in plan.getvalue()
    got = {r["review_id"]: r["ingested_at"] for r in cur.collect()}
    assert len(got) == 6001 and got[1].timestamp() == 1004
    by_hotel = {r["hotel_id"]: r["n"] for r in moments(cur, "rating", by=["hotel_id"]).collect()}
    assert by_hotel[7] == 1 + sum(1 for i in range(2, 6002) if i % 3 == 0 or i % 50 == 7)


def test_malformed_summary_lines_are_skipped(spark):
    from lodestar.operators.summaries import parse_summaries

    # Made-up map-task output lines, several deliberately broken.
    lines = ["1\t3\t  2.0\t 0.5\n", "key\tcount\tmean\tvariance", "1\t4\t3.0", "", "1\t0\tnan\tnan",
             "1\t-2\t1.0\t1.0", "1\t2\t1.0\t1.0\textra", "1\t 5 \t1e2\t3", "1\t2.5\t1.0\t1.0", "1\t2\tinf\t0"]
    df = spark.createDataFrame([(f"t{i}", v) for i, v in enumerate(lines)], "task_id string, value string")
    got = sorted(tuple(r) for r in parse_summaries(df).collect())
    assert got == [(3, 2.0, 0.5), (5, 100.0, 3.0)]
    merged = merge_moments(parse_summaries(df)).first()
    assert merged["n"] == 8 and merged["mean"] == pytest.approx((6 + 500) / 8)


def test_command_line_runner_resolves_jobs():
    from lodestar.__main__ import resolve
    from lodestar.plans.reviews import review_tfidf_long

    assert resolve("reviews.review_tfidf_long") is review_tfidf_long
    with pytest.raises(SystemExit):
        resolve("reviews._current")
    with pytest.raises(SystemExit):
        resolve("nowhere.job")


def test_numeric_csv_fails_on_a_non_numeric_field(spark):
    from lodestar.sources.csv import read_numeric_csv

    path = os.path.join(scratch("numeric"), "in")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as out:
        out.write("block_id,a,value\n1,2.5,3\n2,,4\n")
    ok = sorted(tuple(r) for r in read_numeric_csv(spark, path, ["block_id", "a", "value"], ["block_id"]).collect())
    assert ok == [(1, 2.5, 3.0), (2, None, 4.0)]
    with open(os.path.join(path, "part-1.csv"), "w") as out:
        out.write("block_id,a,value\n3,abc,5\n")  # made-up junk field
    with pytest.raises(Exception):
        read_numeric_csv(spark, path, ["block_id", "a", "value"], ["block_id"]).collect()


def test_read_lines_keeps_blank_lines_and_strips_outer_space(spark):
    from lodestar.sources.lines import read_lines

    folder = scratch("lines")
    with open(os.path.join(folder, "a.csv"), "w", newline="") as out:
        out.write("id,price\r\n  1,20\t\r\n\r\n\t\n2,30")
    lines = sorted(r["line"] for r in read_lines(spark, folder).collect())
    assert lines == ["", "", "1,20", "2,30", "id,price"]


def test_a_committed_version_is_never_rewritten(spark):
    from lodestar.operators.store import commit_version, read_version

    store = os.path.join(scratch("replay"), "table")
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    assert commit_version(first, store, 1) is True
    assert commit_version(spark.createDataFrame([(1, "b")], "k int, v string"), store, 1) is False
    assert [tuple(r) for r in read_version(spark, store, 1).collect()] == [(1, "a")]


def test_terms_are_counted_without_gathering_documents(spark):
    docs = spark.createDataFrame([(1, "b a b", 7), (2, "", 8), (3, None, 9), (1, "b", 7)], "doc_id bigint, text string, hotel int")
    assert "Aggregate" not in T.term_frequency(docs)._jdf.queryExecution().optimizedPlan().toString()
    once = T.term_frequency(docs.limit(3))
    assert {(r.doc_id, r.term): r.tf for r in once.collect()} == {(1, "a"): 1 / 3, (1, "b"): 2 / 3, (2, ""): 1.0}
    joined = T.term_counts(docs, keep=["hotel"], repeated_ids=True).where("doc_id = 1")
    assert sorted(map(tuple, joined.collect())) == [(1, 7, 3, "a", 1), (1, 7, 3, "b", 3)]


def test_vectors_hold_the_cells_of_the_long_form(spark):
    docs = spark.createDataFrame([(1, "b a b"), (2, "c"), (3, None), (4, "a")], "doc_id bigint, text string")
    vectors = T.tfidf_vectors(docs, [("a", 0.5), ("b", 3.0)])
    assert "Aggregate" not in vectors._jdf.queryExecution().optimizedPlan().toString()
    assert {r.doc_id: r.features for r in vectors.collect()} == {1: [1 / 3 * 0.5, 2 / 3 * 3.0], 4: [0.5, 0.0]}
    every = T.tfidf_vectors(docs, [("a", 0.5), ("b", 3.0)], with_empty=True)
    assert {r.doc_id for r in every.collect() if r.features == [0.0, 0.0]} == {2, 3}
