"""Jobs that train, save, reload and apply linear models.

Training rows come from ``training_points`` (4-element vectors) and
``embeddings`` (64-element vectors); saved models are rows of
``linear_models``; scoring requests name their model by id.  Models, their
folders and quarantine tables are written under the shared work folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.hashing import seeded_hash
from lodestar.functions.vectors import append_one, dot, scorable
from lodestar.ml.descent import full_batch_descent
from lodestar.ml.descent import full_batch_gradient as gradient_at
from lodestar.ml.gram import gram, grouped_gram
from lodestar.ml.regression import (
    GradientDescentRegressor,
    LinearModel,
    check_training_schema,
    rejection_reason,
    usable_rows,
)
from lodestar.operators.asof import latest_before
from lodestar.session import work_path
from lodestar.sources.tables import read_table, table_path

POINT_FEATURES = 4
EMBEDDING_FEATURES = 64
FIT_STEP_SIZE = 1.0
FIT_ITERATIONS = 1000
SEARCH_STEP_SIZES = (0.001, 0.01, 0.1, 1.0)
SEARCH_FOLDS = 3
SEARCH_SEED = 42

# Saved models the jobs below apply (model_id in linear_models).
SCORING_MODEL = 900000000019
SQL_MODEL = 900000000011
HOUSING_MODEL = 900000000027
EMBEDDING_MODEL = 900000000035

# A registry of up to this many models and this many weights in total (8 bytes
# each) is broadcast to the scoring tasks; a larger one is joined by model id
# with a shuffle instead.
BROADCAST_MODELS_LIMIT = 100_000
BROADCAST_WEIGHTS_LIMIT = 2_000_000


def load_model(spark: SparkSession, data_dir: str, model_id: int) -> LinearModel:
    """The saved model with ``model_id`` (one row of ``linear_models``)."""
    row = read_table(spark, data_dir, "linear_models").where(F.col("model_id") == model_id).first()
    if row is None:
        raise KeyError(f"model {model_id} not found")
    return LinearModel.from_record(row)


def model_record(spark: SparkSession, data_dir: str, model_id: int):
    """The ``linear_models`` row of ``model_id`` (coefficients and training settings)."""
    return read_table(spark, data_dir, "linear_models").where(F.col("model_id") == model_id).first()


def points_regressor(**overrides) -> GradientDescentRegressor:
    settings = dict(stepSize=FIT_STEP_SIZE, numIterations=FIT_ITERATIONS, numFeatures=POINT_FEATURES)
    settings.update(overrides)
    return GradientDescentRegressor(**settings)


def _coefficients_frame(spark: SparkSession, model: LinearModel, **extra) -> DataFrame:
    row = {"weights": model.getWeights(), "bias": model.getBias(), **extra}
    schema = "weights array<double>, bias double" + "".join(
        f", {k} {'bigint' if isinstance(v, int) else 'double'}" for k, v in extra.items())
    return spark.createDataFrame([tuple(row.values())], schema)


# --- training ---------------------------------------------------------------------


def gd_regressor_fit(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit the full-batch regressor to the training points and save the model."""
    points = read_table(spark, data_dir, "training_points")
    model = points_regressor().fit(points)
    model.write().save(path or work_path(spark, "gd_regressor_fit"))
    return _coefficients_frame(spark, model, n_rows=int(model.trainingRows))


def regressor_step_size_search(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Cross-validate the full-batch regressor's step size, refit with the best one and save the model.

    One pass gathers the least-squares statistics of each fold; every fit and
    every validation error follows from their sums.
    """
    points = read_table(spark, data_dir, "training_points")
    folds = points.withColumn("fold", seeded_hash(SEARCH_SEED, F.col("point_id")) % SEARCH_FOLDS)
    rows = usable_rows(folds, "features", "label", POINT_FEATURES, keep=["fold"])
    stats = grouped_gram(rows, "fold", "x", "y", POINT_FEATURES + 1)
    results = []
    for step_size in SEARCH_STEP_SIZES:
        errors = []
        for fold, own in stats.items():
            others = [s for f, s in stats.items() if f != fold]
            theta = full_batch_descent(reduce(add, others), np.zeros(POINT_FEATURES + 1), step_size, FIT_ITERATIONS)
            errors.append(own.mean_squared_error(theta))
        results.append((step_size, float(np.mean(errors))))
    best = min(results, key=lambda r: (r[1], r[0]))[0]
    model = points_regressor(stepSize=best).fit(points)
    model.write().save(path or work_path(spark, "regressor_step_size_search"))
    return spark.createDataFrame([(s, mse, s == best) for s, mse in results],
                                 "step_size double, mean_mse double, best boolean")


def embeddings_gd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full-batch regressor on 64-dimensional embeddings to their integer label."""
    emb = read_table(spark, data_dir, "embeddings").select(
        F.col("embedding").cast("array<double>").alias("features"), "label")
    model = points_regressor(numFeatures=EMBEDDING_FEATURES).fit(emb)
    return _coefficients_frame(spark, model)


def training_points_quarantine(spark: SparkSession, data_dir: str,
                               out_path: str | None = None) -> DataFrame:
    """Write the training rows unusable for fitting, with the first reason, to a table."""
    points = read_table(spark, data_dir, "training_points")
    reason = rejection_reason(F.col("features"), F.col("label"), POINT_FEATURES)
    bad = points.select("point_id", reason.alias("reason")).where(F.col("reason").isNotNull())
    path = out_path or work_path(spark, "training_points_quarantine")
    bad.write.parquet(path)
    return spark.read.parquet(path)


def intercept_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a constant 1 to every training vector (null stays null)."""
    points = read_table(spark, data_dir, "training_points")
    return points.select("point_id", append_one(F.col("features")).alias("features"), "label")


def _point_stats(spark: SparkSession, data_dir: str):
    points = read_table(spark, data_dir, "training_points")
    check_training_schema(points.schema, "features", "label")
    return gram(usable_rows(points, "features", "label", POINT_FEATURES), "x", "y", POINT_FEATURES + 1)


def full_batch_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient of half the MSE at a saved model's coefficients, one row per coordinate."""
    record = model_record(spark, data_dir, SCORING_MODEL)
    theta = np.array(list(record["weights"]) + [record["bias"]], dtype=float)
    grad = gradient_at(_point_stats(spark, data_dir), theta)
    return spark.createDataFrame([(i, float(g)) for i, g in enumerate(grad)], "coord int, gradient double")


def gradient_descent_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue full-batch descent from a saved model with its own step size and iterations."""
    record = model_record(spark, data_dir, SCORING_MODEL)
    theta0 = np.array(list(record["weights"]) + [record["bias"]], dtype=float)
    theta = full_batch_descent(_point_stats(spark, data_dir), theta0, float(record["step_size"]),
                               int(record["num_iterations"]))
    return spark.createDataFrame([([float(v) for v in theta[:-1]], float(theta[-1]))],
                                 "weights array<double>, bias double")


# --- pipelines, saving and reloading ---------------------------------------------------


def saved_model_reload(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit a pipeline holding the regressor, save it, load it and score with the copy."""
    points = read_table(spark, data_dir, "training_points")
    fitted = Pipeline(stages=[points_regressor()]).fit(points)
    path = path or work_path(spark, "saved_model_reload")
    fitted.write().save(path)
    reloaded = PipelineModel.load(path)
    return reloaded.transform(points).select("point_id", "prediction")


def saved_estimator_reload(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save an unfitted pipeline, load it, and train with the reloaded estimator."""
    pipeline = Pipeline(stages=[points_regressor()])
    path = path or work_path(spark, "saved_estimator_reload")
    pipeline.write().save(path)
    estimator = Pipeline.load(path).getStages()[0]
    points = read_table(spark, data_dir, "training_points")
    model = estimator.fit(points)
    return spark.createDataFrame(
        [(estimator.getStepSize(), estimator.getNumIterations(), model.getWeights(), model.getBias())],
        "step_size double, num_iterations int, weights array<double>, bias double")


def stage_fit_custom_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and score the stage on renamed columns ``x``, ``y`` and ``y_hat``."""
    points = read_table(spark, data_dir, "training_points").select(
        "point_id", F.col("features").alias("x"), F.col("label").alias("y"))
    stage = points_regressor(featuresCol="x", labelCol="y", predictionCol="y_hat")
    fitted = Pipeline(stages=[stage]).fit(points)
    return fitted.transform(points).select("point_id", "y", "y_hat")


# --- scoring ---------------------------------------------------------------------------


def gd_model_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every training point with a saved model, keeping the label."""
    model = load_model(spark, data_dir, SCORING_MODEL)
    points = read_table(spark, data_dir, "training_points")
    return model.transform(points).select("point_id", "label", model.getPredictionCol())


def embeddings_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every embedding with the saved 64-weight model."""
    model = load_model(spark, data_dir, EMBEDDING_MODEL).setPredictionCol("prediction")
    emb = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.col("embedding").cast("array<double>").alias(model.getFeaturesCol()))
    return model.transform(emb).select("vec_id", "prediction")


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request id.

    Retries repeat whole rows, so this may follow the scoring, when rows are
    narrow and cheap to shuffle.
    """
    return requests.dropDuplicates(["request_id"])


def sql_model_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a saved model as a SQL function and score its requests in SQL."""
    model = load_model(spark, data_dir, SQL_MODEL)
    name = model.register(spark, "model_predict")
    requests = read_table(spark, data_dir, "score_requests").where(F.col("model_id") == SQL_MODEL)
    return unique_requests(requests.select("request_id", F.expr(f"{name}(features)").alias("prediction")))


def score_with_models(requests: DataFrame, models: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Score each request with the model it names (null when the model is unknown).

    ``keep`` names further request columns to return.

    The registry is broadcast only when its model and weight counts are
    within ``BROADCAST_MODELS_LIMIT`` and ``BROADCAST_WEIGHTS_LIMIT``;
    otherwise the join shuffles on model id and adaptive execution splits
    the partitions of hot models.
    """
    registry = models.select("model_id", F.col("weights").alias("_w"), F.col("bias").alias("_b"))
    size = registry.agg(F.count(F.lit(1)).alias("m"), F.sum(F.size("_w")).alias("w")).first()
    if size["m"] <= BROADCAST_MODELS_LIMIT and (size["w"] or 0) <= BROADCAST_WEIGHTS_LIMIT:
        registry = F.broadcast(registry)
    joined = requests.join(registry, on="model_id", how="left")
    score = F.when(scorable(F.col("features"), F.size("_w")),
                   dot(F.col("features"), F.col("_w")) + F.col("_b"))
    return joined.select("request_id", "model_id", score.alias("prediction"), *keep)


def score_requests_batch(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Score every distinct request with its saved model and write the predictions."""
    requests = read_table(spark, data_dir, "score_requests")
    scored = unique_requests(score_with_models(requests, read_table(spark, data_dir, "linear_models")))
    path = out_path or work_path(spark, "score_requests_batch")
    scored.write.parquet(path)
    return spark.read.parquet(path)


def score_requests_asof(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Score each request with the newest model of its length saved before it, and write the predictions.

    A model saved later never changes an earlier answer.  Requests without
    features or without such a model get nulls.
    """
    # declared, so that times are instants
    requests = spark.read.schema("request_id bigint, features array<double>, requested_at timestamp").parquet(
        table_path(data_dir, "score_requests")).withColumn("length", F.size("features"))
    models = spark.read.schema("model_id bigint, weights array<double>, bias double, saved_at timestamp").parquet(
        table_path(data_dir, "linear_models")).withColumn("length", F.size("weights"))
    found = latest_before(requests, "requested_at", models, "saved_at", "length", "model_id", ["model_id", "weights", "bias"])
    scored = found.select("request_id", "model_id",
                          (dot(F.col("features"), F.col("weights")) + F.col("bias")).alias("prediction"))
    path = out_path or work_path(spark, "score_requests_asof")
    unique_requests(scored).write.parquet(path)
    return spark.read.parquet(path)


# --- reference SQL (DuckDB) --------------------------------------------------------


def _score_sql(f: str, w: str, b: str) -> str:
    return (f"CASE WHEN {f} IS NOT NULL AND len({f}) = len({w}) AND list_count({f}) = len({f}) "
            f"THEN list_sum(list_transform(range(1, len({f}) + 1), lambda i: {f}[i] * {w}[i])) + {b} END")


_USABLE_POINTS_SQL = """
usable AS (
  SELECT features AS f, label AS y FROM training_points
  WHERE features IS NOT NULL AND len(features) = 4 AND list_count(features) = 4
    AND list_bool_and(list_transform(features, lambda e: isfinite(e))) AND isfinite(label)
)"""

GD_MODEL_TRANSFORM_SQL = f"""
WITH m AS (SELECT weights AS w, bias AS b FROM linear_models WHERE model_id = {SCORING_MODEL})
SELECT point_id, label, {_score_sql('features', 'w', 'b')} AS prediction FROM training_points, m"""

EMBEDDINGS_SCORING_SQL = f"""
WITH m AS (SELECT weights AS w, bias AS b FROM linear_models WHERE model_id = {EMBEDDING_MODEL})
SELECT vec_id, {_score_sql('e', 'w', 'b')} AS prediction
FROM (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings), m"""

INTERCEPT_FEATURES_SQL = """
SELECT point_id, CASE WHEN features IS NOT NULL THEN list_append(features, 1.0::DOUBLE) END AS features, label
FROM training_points"""

TRAINING_POINTS_QUARANTINE_SQL = """
SELECT point_id, reason FROM (
  SELECT point_id, CASE
    WHEN features IS NULL THEN 'null_features'
    WHEN len(features) <> 4 THEN 'wrong_length'
    WHEN list_count(features) < 4 OR NOT list_bool_and(list_transform(features, lambda e: isfinite(e)))
      THEN 'bad_element'
    WHEN label IS NULL OR NOT isfinite(label) THEN 'null_label' END AS reason
  FROM training_points) WHERE reason IS NOT NULL"""

FULL_BATCH_GRADIENT_SQL = f"""
WITH m AS (SELECT weights AS w, bias AS b FROM linear_models WHERE model_id = {SCORING_MODEL}),
{_USABLE_POINTS_SQL},
r AS (SELECT f, list_sum(list_transform(range(1, 5), lambda i: f[i] * w[i])) + b - y AS res FROM usable, m)
SELECT CAST(c AS INTEGER) AS coord, avg(res * CASE WHEN c < 4 THEN f[c + 1] ELSE 1.0 END) AS gradient
FROM r, range(5) t(c) GROUP BY c"""

_UNIQUE_REQUESTS_SQL = """
req AS (SELECT * FROM score_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1)"""

SQL_MODEL_FUNCTION_SQL = f"""
WITH {_UNIQUE_REQUESTS_SQL},
m AS (SELECT weights AS w, bias AS b FROM linear_models WHERE model_id = {SQL_MODEL})
SELECT request_id, {_score_sql('features', 'w', 'b')} AS prediction
FROM req, m WHERE req.model_id = {SQL_MODEL}"""

SCORE_REQUESTS_BATCH_SQL = f"""
WITH {_UNIQUE_REQUESTS_SQL}
SELECT request_id, req.model_id, {_score_sql('features', 'weights', 'bias')} AS prediction
FROM req LEFT JOIN linear_models lm ON req.model_id = lm.model_id"""


def gradient_descent_sql(rows_cte: str, d: int, step_size: float, num_iterations: int,
                         start: str | None = None, extra: str = "", final: str | None = None) -> str:
    """DuckDB statement of full-batch descent over ``rows(f, y)`` with ``f`` of length ``d``.

    The Gram sums are gathered once and a recursive CTE applies the halving
    schedule; ``start`` is a CTE body giving ``t0..t{d}`` (zeros by default).
    Output: ``weights``, ``bias`` and any ``extra`` select items, or the
    ``final`` statement, which can read the fitted ``t0..t{d}`` from ``fitted``.
    """
    x = [f"f[{i + 1}]" for i in range(d)] + ["1.0"]
    sums = ", ".join([f"sum({x[i]} * {x[j]}) AS g{i}_{j}" for i in range(d + 1) for j in range(d + 1)]
                     + [f"sum({x[i]} * y) AS h{i}" for i in range(d + 1)] + ["count(*) AS n"])
    t = [f"t{i}" for i in range(d + 1)]
    zero = ", ".join(f"0.0::DOUBLE AS {c}" for c in t)
    rate = f"({step_size} / pow(2, floor((i) / 100)))"
    updates = ", ".join(
        f"{t[i]} - {rate} * (({' + '.join(f'g{i}_{j} * {t[j]}' for j in range(d + 1))}) - h{i}) / n"
        for i in range(d + 1))
    start_sql = start or f"SELECT {zero}"
    return f"""WITH RECURSIVE {rows_cte},
gram AS (SELECT {sums} FROM rows),
init AS ({start_sql}),
it AS (
  SELECT 0 AS i, {', '.join(t)} FROM init
  UNION ALL
  SELECT i + 1, {updates} FROM it, gram WHERE i < {num_iterations - 1}
),
fitted AS (SELECT it.*, gram.n FROM it, gram WHERE i = {num_iterations - 1})
{final or f"SELECT [{', '.join(t[:-1])}] AS weights, {t[-1]} AS bias{extra} FROM fitted"}"""


_POINT_ROWS_SQL = _USABLE_POINTS_SQL.replace("usable AS", "rows AS")

GD_REGRESSOR_FIT_SQL = gradient_descent_sql(_POINT_ROWS_SQL, POINT_FEATURES, FIT_STEP_SIZE, FIT_ITERATIONS,
                                            extra=", n AS n_rows")

SAVED_ESTIMATOR_RELOAD_SQL = gradient_descent_sql(
    _POINT_ROWS_SQL, POINT_FEATURES, FIT_STEP_SIZE, FIT_ITERATIONS).replace(
    "SELECT [t0, t1, t2, t3] AS weights", "SELECT 1.0::DOUBLE AS step_size, 1000 AS num_iterations, "
    "[t0, t1, t2, t3] AS weights")

GRADIENT_DESCENT_RUN_SQL = gradient_descent_sql(
    _POINT_ROWS_SQL, POINT_FEATURES, 0.5, 500,
    start=(f"SELECT weights[1] AS t0, weights[2] AS t1, weights[3] AS t2, weights[4] AS t3, bias AS t4 "
           f"FROM linear_models WHERE model_id = {SCORING_MODEL}"))


def _fitted_score_sql(f: str) -> str:
    return (f"CASE WHEN {f} IS NOT NULL AND len({f}) = 4 AND list_count({f}) = 4 "
            f"THEN {f}[1] * t0 + {f}[2] * t1 + {f}[3] * t2 + {f}[4] * t3 + t4 END")


STAGE_FIT_CUSTOM_COLUMNS_SQL = gradient_descent_sql(
    _POINT_ROWS_SQL, POINT_FEATURES, FIT_STEP_SIZE, FIT_ITERATIONS,
    final=f"SELECT point_id, label AS y, {_fitted_score_sql('features')} AS y_hat FROM training_points, fitted")

SAVED_MODEL_RELOAD_SQL = gradient_descent_sql(
    _POINT_ROWS_SQL, POINT_FEATURES, FIT_STEP_SIZE, FIT_ITERATIONS,
    final=f"SELECT point_id, {_fitted_score_sql('features')} AS prediction FROM training_points, fitted")

_EMBEDDING_ROWS_SQL = """
rows AS (
  SELECT CAST(embedding AS DOUBLE[]) AS f, CAST(label AS DOUBLE) AS y FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64
    AND list_bool_and(list_transform(embedding, lambda e: isfinite(e))) AND label IS NOT NULL
)"""

EMBEDDINGS_GD_FIT_SQL = gradient_descent_sql(_EMBEDDING_ROWS_SQL, EMBEDDING_FEATURES, FIT_STEP_SIZE,
                                             FIT_ITERATIONS)

SCORE_REQUESTS_ASOF_SQL = f"""
WITH requests AS (SELECT DISTINCT ON (request_id) request_id, features, requested_at FROM score_requests),
chosen AS (
  SELECT r.request_id, r.features, m.model_id, m.weights, m.bias
  FROM requests r LEFT JOIN linear_models m ON len(m.weights) = len(r.features) AND m.saved_at <= r.requested_at
  QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY m.saved_at DESC, m.model_id DESC) = 1)
SELECT request_id, model_id, {_score_sql("features", "weights", "bias")} AS prediction FROM chosen"""
