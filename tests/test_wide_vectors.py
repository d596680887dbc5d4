"""Descent over vectors too wide for a matrix of products, against the narrow form and plain steps."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from lodestar.ml import minibatch, regression
from lodestar.ml.descent import step_schedule
from lodestar.ml.minibatch import MiniBatchRegressor
from lodestar.ml.regression import GradientDescentRegressor


def dense_table(spark, rows, d, seed=1):
    draw = np.random.default_rng(seed)
    x = draw.normal(size=(rows, d)) * 0.3 / np.sqrt(d)
    y = x @ draw.normal(size=d) + 2 + draw.normal(size=rows) * 0.01
    table = [(i, x[i].tolist(), float(y[i])) for i in range(rows)]
    odd = [(-1, None, 1.0), (-2, [1.0] * (d - 1), 1.0), (-3, [float("nan")] * d, 1.0), (-4, [0.0] * d, None),
           (-5, [None] * d, 1.0)]
    return x, y, spark.createDataFrame(table + odd, "id bigint, features array<double>, label double")


def test_wide_fit_equals_the_narrow_one(spark, monkeypatch):
    _, _, table = dense_table(spark, 300, 64)
    regressor = GradientDescentRegressor(stepSize=1.0, numFeatures=64, initialWeights=[0.1] * 65)
    narrow = regressor.fit(table)
    monkeypatch.setattr(regression, "WIDE", 10)
    sparse = regressor.fit(table)
    assert sparse.getWeights() == pytest.approx(narrow.getWeights(), rel=1e-8, abs=1e-11)
    assert sparse.getBias() == pytest.approx(narrow.getBias(), rel=1e-9) and sparse.trainingRows == narrow.trainingRows == 300


def test_a_hundred_thousand_sparse_features(spark):
    draw = np.random.default_rng(2)
    d, rows = 100_000, []
    for _ in range(400):
        at = np.sort(draw.choice(d, 20, replace=False))
        rows.append((Vectors.sparse(d, at.tolist(), draw.normal(size=20).tolist()), float(draw.normal())))
    rows += [(Vectors.dense(np.zeros(d)), 1.0), (None, 1.0)]
    table = spark.createDataFrame(rows, ["features", "label"])
    model = GradientDescentRegressor(stepSize=0.1, numIterations=250).fit(table)

    x = np.zeros((401, d + 1))
    for i, (vector, _) in enumerate(rows[:401]):
        x[i, :d] = vector.toArray()
    x[:, d], y = 1, np.array([label for _, label in rows[:401]])
    theta = np.zeros(d + 1)
    for rate in step_schedule(0.1, 250):
        theta -= rate * x.T @ (x @ theta - y) / 401
    assert np.allclose([*model.getWeights(), model.getBias()], theta, rtol=1e-8, atol=1e-11)
    scored = model.transform(table.limit(3)).select("prediction").collect()
    assert [row.prediction for row in scored] == pytest.approx(list(x[:3] @ theta))


def test_wide_batches_equal_narrow_ones(spark, monkeypatch):
    _, _, table = dense_table(spark, 200, 12)
    regressor = MiniBatchRegressor(orderCol="id", numFeatures=12, numSteps=30, batchSize=40, learningRate=0.05,
                                   validationEvery=10)
    narrow = regressor.fit(table)
    calls = []
    through = minibatch.descend_batches
    monkeypatch.setattr(minibatch, "descend_batches", lambda *given: calls.append(1) or through(*given))
    monkeypatch.setattr(minibatch, "MAX_COLLECTED_VALUES", 5_000)
    few = MiniBatchRegressor(orderCol="id", numFeatures=12, numSteps=30, batchSize=12, learningRate=0.05)
    summed = few.fit(table)
    monkeypatch.setattr(minibatch, "descend_batches", None)
    monkeypatch.setattr(minibatch, "WIDER_THAN_BATCH", 2)
    again = few.fit(table)
    assert calls and summed.getWeights() == pytest.approx(again.getWeights(), rel=1e-9)
    assert [step for step, _ in narrow.validationHistory] == [0, 10, 20]


def test_ten_thousand_features_in_small_batches(spark):
    _, _, table = dense_table(spark, 60, 10_000)
    model = MiniBatchRegressor(orderCol="id", numFeatures=10_000, numSteps=20, batchSize=10, learningRate=0.1,
                               validationEvery=5).fit(table)
    assert len(model.getWeights()) == 10_000
    errors = [error for _, error in model.validationHistory]
    assert errors[-1] < errors[0] / 10
