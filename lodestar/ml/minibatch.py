"""Mini-batch stochastic gradient descent at a constant rate.

Batches are seeded draws with replacement (``operators.sampling``); because
they do not depend on the model, the least-squares statistics of *every*
batch are computed in one grouped aggregation (``groupBy(step)``), and the
sequential updates then run on the driver over steps x d^2 numbers.  Each
update is ``theta -= rate * (2/B) * (S_xx,s theta - S_xy,s)`` with the bias as
the last coordinate, exactly as if the B drawn rows were scored one by one.  Vectors wider than a batch are
not multiplied out; their batches are stored by step and read in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.vectors import append_one, as_double_array
from lodestar.ml.descent import check_finite, mean_squared_error, minibatch_descent
from lodestar.ml.gram import FLAT_LIMIT, gram, grouped_gram
from lodestar.ml.regression import LinearModel, check_training_schema, common_length, rejection_reason
from lodestar.operators.positions import positions_and_count
from lodestar.operators.sampling import sample_batches
from lodestar.session import work_path

# Vectors longer than this many times the rows of a batch are summed up as they are.
WIDER_THAN_BATCH = 1
# Groups x d^2 numbers are collected per block of steps.
MAX_COLLECTED_VALUES = 5_000_000


def batch_rows(fit_rows: DataFrame, pos_col: str, population: int, features: Sequence[str] | str, label: str,
               steps: int, batch_size: int, seed: int = 42) -> DataFrame:
    """``step, x, y`` for every draw: x = the features (columns, or one array column) with 1 appended."""
    x = append_one(F.col(features)) if isinstance(features, str) else F.array(*features, F.lit(1.0))
    drawn = sample_batches(fit_rows.select(pos_col, x.alias("x"), F.col(label).alias("y")), pos_col, population,
                           steps, batch_size, seed)
    return drawn.select("step", "x", "y")


def train_minibatch(fit_rows: DataFrame, pos_col: str, population: int, features: Sequence[str] | str,
                    label: str, steps: int = 500, batch_size: int = 1000, rate: float = 1e-3,
                    seed: int = 42, record: Sequence[int] = (), num_features: int | None = None) -> tuple[np.ndarray, dict]:
    """Train from zero; returns theta (weights then bias) and snapshots after ``record`` steps.

    ``features`` are columns, or the name of an array column with ``num_features`` elements.
    """
    d = (num_features or len(features)) + 1
    rows = batch_rows(fit_rows, pos_col, population, features, label, steps, batch_size, seed)
    if d > WIDER_THAN_BATCH * batch_size:
        return descend_batches(rows, work_path(fit_rows.sparkSession, "batches"), np.zeros(d), steps, rate,
                               batch_size, record)
    block = max(1, MAX_COLLECTED_VALUES // (d * d))
    stats = {}
    for start in range(0, steps, block):
        part = rows.where((F.col("step") >= start) & (F.col("step") < start + block))
        stats.update(grouped_gram(part, "step", "x", "y", d))
    return minibatch_descent(stats, steps, np.zeros(d), rate, batch_size, record)


def descend_batches(rows: DataFrame, path: str, theta: np.ndarray, steps: int, rate: float, batch_size: int,
                    record: Sequence[int] = ()) -> tuple[np.ndarray, dict]:
    """``minibatch_descent`` for vectors wider than a batch has rows, whose products would outgrow the batch.

    ``rows`` holds ``step, x, y`` for all draws.  They are stored by step in the
    new folder ``path`` and read back in blocks of steps, so the driver holds
    about ``MAX_COLLECTED_VALUES`` numbers, or one batch.  Each gradient is as
    long as the vectors.
    """
    block = max(1, MAX_COLLECTED_VALUES // (batch_size * len(theta)))
    stored = rows.withColumn("block", F.floor(F.col("step") / block).cast("int"))
    stored.repartition(-(-steps // block), "block").write.partitionBy("block").parquet(path)
    stored, snapshots, wanted = rows.sparkSession.read.schema(
        "step int, x array<double>, y double, block int").parquet(path), {}, set(record)
    with np.errstate(over="ignore", invalid="ignore"):
        for first in range(0, steps, block):
            found = stored.where(F.col("block") == first // block).select("step", "x", "y").toArrow()
            step, y = found["step"].to_numpy(), found["y"].to_numpy()
            x = found["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(theta))
            for s in range(first, min(steps, first + block)):
                own = step == s
                theta = theta - rate * (2.0 / batch_size) * (x[own].T @ (x[own] @ theta - y[own]))
                if s in wanted:
                    snapshots[s] = theta.copy()
    check_finite(theta)
    return theta, snapshots


def _errors(rows: DataFrame, thetas: Sequence[np.ndarray]) -> list[float]:
    """Mean squared error of ``x . theta`` for ``y`` over all rows, for each theta."""
    d = len(thetas[0])
    if d <= FLAT_LIMIT:
        stats = gram(rows, "x", "y", d)
        return [mean_squared_error(stats, theta) for theta in thetas]
    weights = np.stack(thetas, 1)

    def squares(batches):
        for batch in batches:
            if batch.num_rows:
                x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
                errors = (x @ weights - batch.column("y").to_numpy()[:, None]) ** 2
                yield pa.RecordBatch.from_pydict({"n": [batch.num_rows], "total": [errors.sum(axis=0)]})

    total = rows.mapInArrow(squares, "n bigint, total array<double>").agg(
        F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(len(thetas))]).first()
    return [value / total[0] for value in total[1:]]


class MiniBatchRegressor(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol,
                         DefaultParamsReadable, DefaultParamsWritable):
    """Linear regression by seeded mini-batch SGD at a constant rate.

    Usable rows (a vector of ``numFeatures`` finite elements and a finite
    label) are numbered by ``orderCol`` (unique); the leading
    ``holdoutFraction`` of them are fitted and the rest validate.  Each of
    ``numSteps`` updates uses ``batchSize`` rows drawn with replacement by a
    seeded hash.  The model carries ``validationHistory``: the validation MSE
    after every ``validationEvery``-th update (steps 0, k, 2k, ...).
    """

    learningRate = Param(Params._dummy(), "learningRate", "constant step size", TypeConverters.toFloat)
    batchSize = Param(Params._dummy(), "batchSize", "rows drawn per step", TypeConverters.toInt)
    numSteps = Param(Params._dummy(), "numSteps", "number of updates", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the draws", TypeConverters.toInt)
    holdoutFraction = Param(Params._dummy(), "holdoutFraction", "leading share of rows fitted",
                            TypeConverters.toFloat)
    orderCol = Param(Params._dummy(), "orderCol", "unique column giving the row order", TypeConverters.toString)
    numFeatures = Param(Params._dummy(), "numFeatures", "expected vector length", TypeConverters.toInt)
    validationEvery = Param(Params._dummy(), "validationEvery", "steps between validation scores",
                            TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction",
                 learningRate=1e-3, batchSize=1000, numSteps=500, seed=42, holdoutFraction=0.8,
                 orderCol=None, numFeatures=None, validationEvery=50):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction",
                         learningRate=1e-3, batchSize=1000, numSteps=500, seed=42, holdoutFraction=0.8,
                         validationEvery=50)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame):
        features_col, label_col = self.getFeaturesCol(), self.getLabelCol()
        check_training_schema(dataset.schema, features_col, label_col)
        if not self.isDefined(self.orderCol):
            raise ValueError("orderCol is required: the holdout cut follows the row order")
        order = self.getOrDefault(self.orderCol)
        d = (self.getOrDefault(self.numFeatures) if self.isDefined(self.numFeatures)
             else common_length(dataset, features_col))
        feats = as_double_array(F.col(features_col), dataset.schema[features_col].dataType)
        rows = dataset.select(F.col(order).alias("_order"), feats.alias("_f"),
                              F.col(label_col).cast("double").alias("y"))
        rows = rows.where(rejection_reason(F.col("_f"), F.col("y"), d).isNull())
        ranked, m = positions_and_count(rows, ["_order"], "pos")
        f = math.floor(self.getOrDefault(self.holdoutFraction) * m)
        steps, every = self.getOrDefault(self.numSteps), self.getOrDefault(self.validationEvery)
        record = list(range(0, steps, every)) if every > 0 else []
        theta, snapshots = train_minibatch(
            ranked.where(F.col("pos") < f), "pos", f, "_f", "y", steps, self.getOrDefault(self.batchSize),
            self.getOrDefault(self.learningRate), self.getOrDefault(self.seed), record, d)
        history = []
        if f < m and record:
            rest = ranked.where(F.col("pos") >= f).select(append_one(F.col("_f")).alias("x"), "y")
            history = list(zip(record, _errors(rest, [snapshots[s] for s in record])))
        model = LinearModel(weights=[float(v) for v in theta[:-1]], bias=float(theta[-1]),
                            featuresCol=features_col, labelCol=label_col,
                            predictionCol=self.getPredictionCol())
        model.validationHistory = history
        model.trainingRows = f
        return model
