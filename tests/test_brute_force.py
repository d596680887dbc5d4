"""Jobs without a SQL statement, checked against direct NumPy computations or against each other."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from lodestar.operators import tfidf as T
from lodestar.plans import housing as H
from lodestar.plans import models as M
from lodestar.plans import reviews as R
from lodestar.streaming import jobs as S


def _descent(xs: np.ndarray, ys: np.ndarray, step: float, iterations: int) -> np.ndarray:
    theta = np.zeros(xs.shape[1])
    for i in range(1, iterations):
        theta -= (step / 2 ** ((i - 1) // 100)) * xs.T @ (xs @ theta - ys) / len(ys)
    return theta


def test_embeddings_fit_matches_direct_descent(spark):
    data = sf_dir()
    got = M.embeddings_gd_fit(spark, data).first()
    rows = spark.read.parquet(f"{data}/embeddings.parquet").collect()
    usable = [(list(map(float, r["embedding"])), float(r["label"])) for r in rows
              if r["embedding"] is not None and len(r["embedding"]) == 64 and r["label"] is not None
              and all(e is not None and math.isfinite(e) for e in r["embedding"])]
    xs = np.array([x + [1.0] for x, _ in usable])
    ys = np.array([y for _, y in usable])
    theta = _descent(xs, ys, 1.0, 1000)
    assert got["weights"] + [got["bias"]] == pytest.approx(list(theta), rel=1e-7, abs=1e-9)


def test_rating_model_matches_direct_descent(spark):
    data = sf_dir()
    got = {r["term"]: r["coefficient"] for r in R.rating_from_tfidf(spark, data).collect()}
    docs = R.review_corpus(spark, data, keep=["rating"])
    vocab = sorted(T.vocabulary(docs).collect(), key=lambda r: (-r["df"], r["term"]))
    terms = [r["term"] for r in vocab]
    long = T.tfidf_long(docs, keep=["rating"]).collect()
    by_doc: dict = {}
    for r in long:
        if r["rating"] is not None:
            by_doc.setdefault(r["doc_id"], (r["rating"], {}))[1][r["term"]] = r["tf_idf"]
    xs = np.array([[cells.get(t, 0.0) for t in terms] + [1.0] for _, cells in by_doc.values()])
    ys = np.array([float(rating) for rating, _ in by_doc.values()])
    theta = _descent(xs, ys, 1.0, 1000)
    assert [got[t] for t in terms] + [got[None]] == pytest.approx(list(theta), rel=1e-7, abs=1e-9)


def test_validation_curve_matches_direct_training(spark):
    data = sf_dir()
    curve = {r["step"]: r["mse"] for r in H.validation_curve(spark, data).collect()}
    roles = {r["block_id"]: (r["pos"], r["role"]) for r in H.housing_holdout_split(spark, data).collect()}
    z = {r["block_id"]: r for r in H.fit_standardize(spark, data).collect()}
    fit = sorted((p, b) for b, (p, role) in roles.items() if role == "fit")
    val = [b for b, (_, role) in roles.items() if role == "validation"]
    draws = H.sample_batches(spark, data).collect()
    by_step: dict = {}
    for r in draws:
        by_step.setdefault(r["step"], []).append(r["block_id"])

    def vec(b):
        return np.array([z[b][c] for c in H.Z_FEATURES] + [1.0])

    theta = np.zeros(9)
    want = {}
    for s in range(500):
        xs = np.array([vec(b) for b in by_step[s]])
        ys = np.array([z[b][H.Z_TARGET] for b in by_step[s]])
        theta = theta - 0.001 * (2 / 1000) * xs.T @ (xs @ theta - ys)
        if s % 50 == 0:
            vx = np.array([vec(b) for b in val])
            vy = np.array([z[b][H.Z_TARGET] for b in val])
            want[s] = float(np.mean((vx @ theta - vy) ** 2))
    assert len(fit) == math.floor(0.8 * len(roles))
    assert curve == pytest.approx(want, rel=1e-9)


def test_workflow_predictions_follow_the_trained_model(spark):
    data = sf_dir()
    out = H.run_workflow(spark, data)
    model = H.sgd_fit(spark, data).first()
    stats = {r["column_name"]: r for r in H.scaler_stats(spark, data).collect()}
    split = {r["block_id"]: r for r in H.housing_train_test_split(spark, data).collect()}
    housing = {r["block_id"]: r for r in spark.read.parquet(f"{data}/housing.parquet").collect()}
    preds = {r["block_id"]: (r["pos"], r["prediction"]) for r in out["predictions"].collect()}
    for block, (pos, pred) in preds.items():
        row = housing[block]
        z = [(row[c] - stats[c]["mean"]) / stats[c]["scale"] for c in H.FEATURES]
        score = float(np.dot(model["weights"], z) + model["bias"])
        assert pred == pytest.approx(score * stats["value"]["scale"] + stats["value"]["mean"], rel=1e-9)
        assert split[block]["split"] == "test" and split[block]["pos"] == pos
    complete_test = [b for b, r in split.items() if r["split"] == "test"
                     and all(housing[b][c] is not None for c in H.COLUMNS)]
    assert sorted(preds) == sorted(complete_test)
    m = out["metrics"].first()
    errors = [(housing[b]["value"] - preds[b][1]) ** 2 for b in preds]
    values = [housing[b]["value"] for b in preds]
    assert m["n"] == len(preds) and m["mse"] == pytest.approx(np.mean(errors), rel=1e-9)
    assert m["r2"] == pytest.approx(1 - np.sum(errors) / np.sum((np.array(values) - np.mean(values)) ** 2),
                                    rel=1e-9)


def test_saved_model_reload_scores_like_the_fitted_model(spark):
    data = sf_dir()
    reloaded = {r["point_id"]: r["prediction"] for r in M.saved_model_reload(spark, data).collect()}
    fit = M.gd_regressor_fit(spark, data).first()
    points = spark.read.parquet(f"{data}/training_points.parquet").collect()
    for p in points:
        f = p["features"]
        if f is None or len(f) != 4 or any(v is None for v in f):
            assert reloaded[p["point_id"]] is None
        else:
            want = float(np.dot(fit["weights"], f) + fit["bias"])
            got = reloaded[p["point_id"]]
            assert (math.isnan(got) and math.isnan(want)) or got == pytest.approx(want, rel=1e-12)


def test_approximate_answers_meet_their_bounds(spark):
    data = sf_dir()
    exact = {r["term"]: r["df"] for r in R.document_frequency(spark, data).collect()}
    est = {r["term"]: r["df_estimate"] for r in R.approx_document_frequency(spark, data).collect()}
    assert set(est) == set(exact)
    errors = sorted(abs(est[t] - exact[t]) / exact[t] for t in exact)
    assert errors[int(0.95 * len(errors)) - 1] <= 0.05 and errors[-1] <= 0.2
    size = R.approx_vocabulary_size(spark, data).first()["n_terms_estimate"]
    assert abs(size - len(exact)) <= 0.02 * len(exact)
    top = {r["term"]: r["df_estimate"] for r in R.approx_top_terms(spark, data).collect()}
    cut = sorted(exact.values(), reverse=True)[min(99, len(exact)) - 1]
    assert len(top) <= 99
    assert all(t in top for t, d in exact.items() if d > 1.05 * cut)
    assert all(exact[t] >= 0.95 * cut and abs(v - exact[t]) <= 0.05 * exact[t] for t, v in top.items())


def test_late_windows_count_each_delivered_rating_once(spark):
    data = sf_dir()
    emitted = S.stream_late_rating_windows(spark, data).collect()
    windows = {(r["hotel_id"], r["day"]): (r["n"], r["mean_rating"]) for r in emitted}
    feed = R.read_reviews(spark, data).withColumn("day", F.to_date("posted_at"))
    direct = {(r["hotel_id"], r["day"]): (r["n"], r["m"]) for r in
              feed.groupBy("hotel_id", "day").agg(F.count("rating").alias("n"), F.avg("rating").alias("m")).collect()}
    assert windows and set(windows) <= set(direct)
    for key, (n, mean) in windows.items():
        assert n == direct[key][0] and (mean == direct[key][1] or mean == pytest.approx(direct[key][1]))


def test_minibatch_estimator_reproduces_the_housing_training(spark):
    from lodestar.ml.minibatch import MiniBatchRegressor

    data = sf_dir()
    train = H.fit_standardize(spark, data)
    order = H.housing_train_test_split(spark, data).select("block_id", "pos")
    rows = train.join(order, "block_id").select(
        "pos", F.array(*H.Z_FEATURES).alias("features"), F.col(H.Z_TARGET).alias("label"))
    model = MiniBatchRegressor(orderCol="pos").fit(rows)
    want = H.sgd_fit(spark, data).first()
    assert model.getWeights() + [model.getBias()] == pytest.approx(want["weights"] + [want["bias"]], rel=1e-9)
    curve = {r["step"]: r["mse"] for r in H.validation_curve(spark, data).collect()}
    assert dict(model.validationHistory) == pytest.approx(curve, rel=1e-9)


def test_tfidf_matrix_is_the_pivoted_long_form(spark):
    data = sf_dir()
    wide = R.review_tfidf_matrix(spark, data)
    docs = R.review_corpus(spark, data)
    vocab = sorted(T.vocabulary(docs).collect(), key=lambda r: (-r["df"], r["term"]))
    assert wide.columns == ["doc_id"] + [f"t_{r['term']}" for r in vocab]
    cells: dict = {}
    for r in R.review_tfidf_long(spark, data).collect():
        cells.setdefault(r["doc_id"], {})[f"t_{r['term']}"] = r["tf_idf"]
    rows = wide.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(cells)
    for r in rows:
        for c in wide.columns[1:]:
            assert r[c] == pytest.approx(cells[r["doc_id"]].get(c, 0.0), rel=1e-12)
