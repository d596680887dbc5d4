"""Linear regression by gradient descent as ``pyspark.ml`` pipeline stages.

``GradientDescentRegressor`` is an Estimator: it appends a constant 1 to the
features (the bias becomes the last weight), keeps only usable rows, gathers
the least-squares statistics in one Spark aggregation and runs the step
schedule on them.  ``LinearModel`` is the fitted Model: scoring is a single
native column expression (no UDF), so it runs in whole-stage code generation
and works unchanged on streaming DataFrames.  Both save and load with the
standard ML writers, alone or inside a ``Pipeline``/``PipelineModel``; the
coefficients are stored as parameters and round-trip bit for bit.

Usable training rows have a non-null vector of exactly ``numFeatures`` non-null
finite elements and a non-null finite label.  ``numFeatures`` may stay unset
when all vectors have the same length; otherwise fitting raises an error.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions.vectors import all_finite, append_one, as_double_array, linear_score, sparse_parts
from lodestar.ml.descent import full_batch_descent
from lodestar.ml.gram import gram
from lodestar.ml.wide import SparseRows, sparse_descent

NULL_FEATURES = "null_features"
WRONG_LENGTH = "wrong_length"
BAD_ELEMENT = "bad_element"
NULL_LABEL = "null_label"

#: Vectors longer than this are summed up as they are; shorter ones as d x d products, in a single pass.
WIDE = 1000


class _LinearParams(HasFeaturesCol, HasLabelCol, HasPredictionCol):
    pass


def check_training_schema(schema: T.StructType, features_col: str, label_col: str) -> None:
    """Reject a non-vector features column or a non-numeric label before any work."""
    if features_col not in schema.names:
        raise ValueError(f"features column {features_col!r} not found")
    if label_col not in schema.names:
        raise ValueError(f"label column {label_col!r} not found")
    as_double_array(F.col(features_col), schema[features_col].dataType)
    if not isinstance(schema[label_col].dataType, T.NumericType):
        raise TypeError(f"label must be numeric, got {schema[label_col].dataType.simpleString()}")


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def rejection_reason(features: Column, label: Column, num_features: int) -> Column:
    """First reason a training row is unusable, or null for a usable row."""
    return (F.when(features.isNull(), F.lit(NULL_FEATURES))
            .when(F.size(features) != num_features, F.lit(WRONG_LENGTH))
            .when(~all_finite(features), F.lit(BAD_ELEMENT))
            .when(~_finite(label), F.lit(NULL_LABEL)))


def usable_rows(df: DataFrame, features_col: str, label_col: str,
                num_features: int, keep: Sequence[str] = ()) -> DataFrame:
    """``x`` (features with 1 appended), ``y`` and the columns ``keep`` for every usable row."""
    feats = as_double_array(F.col(features_col), df.schema[features_col].dataType)
    label = F.col(label_col).cast("double")
    rows = df.select(feats.alias("_f"), label.alias("y"), *keep)
    ok = rows.where(rejection_reason(F.col("_f"), F.col("y"), num_features).isNull())
    return ok.select(append_one(F.col("_f")).alias("x"), "y", *keep)


def usable_sparse_rows(df: DataFrame, features_col: str, label_col: str, num_features: int) -> DataFrame:
    """``usable_rows`` in sparse form: ``indices``, ``values`` (with the constant 1 last) and ``y``."""
    size, indices, values = sparse_parts(F.col(features_col), df.schema[features_col].dataType)
    rows = df.select(size.alias("size"), indices.alias("indices"), values.alias("values"),
                     F.col(label_col).cast("double").alias("y"))
    ok = rows.where((F.col("size") == num_features) & all_finite(F.col("values")) & _finite(F.col("y")))
    return ok.select(F.array_append("indices", F.lit(num_features)).alias("indices"),
                     append_one(F.col("values")).alias("values"), "y")


def common_length(df: DataFrame, features_col: str) -> int:
    """The length that all non-null vectors share; an error lists the lengths if they differ."""
    size, _, _ = sparse_parts(F.col(features_col), df.schema[features_col].dataType)
    sizes = df.where(F.col(features_col).isNotNull()).groupBy(size.alias("k")).count().orderBy("k").take(20)
    if not sizes:
        raise ValueError("no feature vectors to learn from")
    if len(sizes) > 1:
        found = ", ".join(f"{r['k']} ({r['count']} rows)" for r in sizes)
        raise ValueError(f"feature vectors differ in length: {found}; set numFeatures to the one to learn from")
    return int(sizes[0]["k"])


class GradientDescentRegressor(Estimator, _LinearParams, DefaultParamsReadable, DefaultParamsWritable):
    """Least-squares linear regression trained by full-batch gradient descent.

    ``numIterations`` = N performs N - 1 updates; the step is halved after
    every 100th update.  Fitting changes no state of the estimator.
    """

    stepSize = Param(Params._dummy(), "stepSize", "initial step size", TypeConverters.toFloat)
    numIterations = Param(Params._dummy(), "numIterations",
                          "number of iterations (updates = numIterations - 1)", TypeConverters.toInt)
    numFeatures = Param(Params._dummy(), "numFeatures",
                        "expected vector length; rows of another length are left out",
                        TypeConverters.toInt)
    initialWeights = Param(Params._dummy(), "initialWeights",
                           "starting weights followed by the starting bias", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction",
                 stepSize=1e-3, numIterations=1000, numFeatures=None, initialWeights=None):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction",
                         stepSize=1e-3, numIterations=1000)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def setFeaturesCol(self, value):
        return self._set(featuresCol=value)

    def setLabelCol(self, value):
        return self._set(labelCol=value)

    def setPredictionCol(self, value):
        return self._set(predictionCol=value)

    def setStepSize(self, value):
        return self._set(stepSize=value)

    def setNumIterations(self, value):
        return self._set(numIterations=value)

    def setNumFeatures(self, value):
        return self._set(numFeatures=value)

    def setInitialWeights(self, value):
        return self._set(initialWeights=value)

    def getStepSize(self) -> float:
        return self.getOrDefault(self.stepSize)

    def getNumIterations(self) -> int:
        return self.getOrDefault(self.numIterations)

    def _fit(self, dataset: DataFrame) -> LinearModel:
        features_col, label_col = self.getFeaturesCol(), self.getLabelCol()
        check_training_schema(dataset.schema, features_col, label_col)
        d = (self.getOrDefault(self.numFeatures) if self.isDefined(self.numFeatures)
             else common_length(dataset, features_col))
        start = (np.array(self.getOrDefault(self.initialWeights), dtype=float)
                 if self.isDefined(self.initialWeights) else np.zeros(d + 1))
        if start.shape != (d + 1,):
            raise ValueError(f"initialWeights needs {d + 1} values (weights then bias)")
        if d > WIDE:
            with SparseRows(usable_sparse_rows(dataset, features_col, label_col, d), d + 1) as stats:
                theta = sparse_descent(stats, start, self.getStepSize(), self.getNumIterations())
        else:
            stats = gram(usable_rows(dataset, features_col, label_col, d), "x", "y", d + 1)
            theta = full_batch_descent(stats, start, self.getStepSize(), self.getNumIterations())
        model = LinearModel(weights=[float(v) for v in theta[:-1]], bias=float(theta[-1]),
                            featuresCol=features_col, labelCol=label_col,
                            predictionCol=self.getPredictionCol())
        model.trainingRows = stats.n
        return self._copyValues(model)


class LinearModel(Model, _LinearParams, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted linear model: ``prediction = weights . features + bias``.

    The prediction is null when the vector is null, has another length than
    the weights, or holds a null element; a NaN element gives NaN.
    """

    weights = Param(Params._dummy(), "weights", "coefficients", TypeConverters.toListFloat)
    bias = Param(Params._dummy(), "bias", "intercept", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, weights=None, bias=0.0, featuresCol="features", labelCol="label",
                 predictionCol="prediction"):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction",
                         bias=0.0)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})
        self.trainingRows = None

    @classmethod
    def from_record(cls, record) -> LinearModel:
        """A model from a saved-model record (uid, columns, weights, bias)."""
        model = cls(weights=list(record["weights"]), bias=float(record["bias"]),
                    featuresCol=record["features_col"], labelCol=record["label_col"],
                    predictionCol=record["prediction_col"])
        model._resetUid(record["uid"])
        return model

    def setFeaturesCol(self, value):
        return self._set(featuresCol=value)

    def setPredictionCol(self, value):
        return self._set(predictionCol=value)

    def getWeights(self) -> list[float]:
        return list(self.getOrDefault(self.weights))

    def getBias(self) -> float:
        return float(self.getOrDefault(self.bias))

    def score(self, features: Column, data_type: T.DataType) -> Column:
        """The prediction expression for a features column of the given type."""
        return linear_score(as_double_array(features, data_type), self.getWeights(), self.getBias())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col = self.getFeaturesCol()
        if col not in dataset.columns:
            raise ValueError(f"features column {col!r} not found")
        return dataset.withColumn(self.getPredictionCol(),
                                  self.score(F.col(col), dataset.schema[col].dataType))

    def sql_body(self, arg: str = "x") -> str:
        """SQL expression of the prediction for an ``array<double>`` argument."""
        w = self.getWeights()
        terms = " + ".join(f"{arg}[{j}] * {float(v)!r}" for j, v in enumerate(w)) or "0.0"
        return (f"CASE WHEN {arg} IS NOT NULL AND size({arg}) = {len(w)} "
                f"AND NOT exists({arg}, e -> e IS NULL) THEN {terms} + {self.getBias()!r} END")

    def register(self, spark: SparkSession, name: str | None = None) -> str:
        """Make the model callable from SQL as ``name(array<double>) -> double``."""
        name = name or f"{self.uid}_predict"
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(x ARRAY<DOUBLE>) "
                  f"RETURNS DOUBLE RETURN {self.sql_body('x')}")
        return name
