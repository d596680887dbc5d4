"""Housing regression: split, standardize, train by mini-batch or full-batch descent.

``value`` (median house value) is the target and comes last; the 8 features
are listed in ``FEATURES``.  *Complete* rows have no null column.  The split
orders blocks by a seeded md5 hash of ``block_id``: the first 75% train, the
rest test.  Scaler statistics come from complete train rows only; complete
train rows, renumbered in split order, are cut 80/20 into fit and validation
rows; mini-batch training draws 500 seeded batches of 1,000 fit rows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.vectors import dot_literal
from lodestar.ml.descent import full_batch_descent, mean_squared_error, minibatch_update
from lodestar.ml.gram import gram
from lodestar.ml.minibatch import batch_rows, train_minibatch
from lodestar.operators.metrics import regression_metrics as metrics_of
from lodestar.operators.sampling import sample_batches as draw_batches
from lodestar.operators.scaling import Standardizer, column_stats, fit_standardizer
from lodestar.operators.splits import FIT, TEST, TRAIN, VALIDATION, in_train_part, split_with_subset_positions, train_test_split
from lodestar.plans.models import HOUSING_MODEL, gradient_descent_sql, load_model
from lodestar.session import work_path
from lodestar.sources.csv import read_column, read_numeric_csv, write_column, write_csv
from lodestar.sources.tables import read_table

FEATURES = ["med_income", "house_age", "ave_rooms", "ave_bedrooms", "population",
            "ave_occupancy", "latitude", "longitude"]
TARGET = "value"
COLUMNS = FEATURES + [TARGET]
Z_FEATURES = [f"z_{c}" for c in FEATURES]
Z_TARGET = f"z_{TARGET}"

SEED = 42
TRAIN_SIZE = 0.75
FIT_FRACTION = 0.8
STEPS = 500
BATCH_SIZE = 1000
RATE = 1e-3
CURVE_EVERY = 50
GD_STEP_SIZE = 1.0
GD_ITERATIONS = 1000


def read_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "housing").select("block_id", *COLUMNS)


def complete(df: DataFrame) -> DataFrame:
    """Rows with no null column."""
    return df.where(_complete_condition())


def split_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All blocks with ``split`` ('train'/'test') and ``pos`` (position within the part)."""
    return train_test_split(read_housing(spark, data_dir), "block_id", TRAIN_SIZE, SEED)


def _complete_condition() -> Column:
    cond = F.lit(True)
    for c in COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def _complete_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete train rows without positions; no row is shuffled to find them."""
    housing = read_housing(spark, data_dir)
    return complete(housing.where(in_train_part(housing, "block_id", TRAIN_SIZE, SEED)))


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete train rows with ``cpos``, their position among complete train rows in split order.

    The split and this numbering share one counting job and one window.
    """
    split = _split_with_complete_positions(spark, data_dir)
    return complete(split.where(F.col("split") == TRAIN))


class _Prepared:
    """Complete train rows, the fitted scaler and the fit/validation cut.

    With ``cache`` the train rows and the numbered rows are persisted for
    the several jobs that read them; every position is a deterministic
    function of the data (seeded hash order), so a lost cached partition is
    recomputed identically.  ``release`` drops the cache.
    """

    def __init__(self, train: DataFrame, cache: bool = False):
        self._cached = []
        self.train = self._keep(train, cache)
        self.scaler = fit_standardizer(self.train, COLUMNS)
        # Positions among complete train rows came with the split.
        self.m = self.scaler.counts[TARGET]
        self.f = math.floor(FIT_FRACTION * self.m)
        z = self.scaler.transform(self.train, COLUMNS, keep=["block_id", F.col("cpos").alias("pos")])
        ranked = z.withColumn("role", F.when(F.col("pos") < self.f, F.lit(FIT)).otherwise(F.lit(VALIDATION)))
        self.ranked = self._keep(ranked, cache)

    def _keep(self, df: DataFrame, cache: bool) -> DataFrame:
        if cache:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._cached.append(df)
        return df

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()

    @property
    def fit_rows(self) -> DataFrame:
        return self.ranked.where(F.col("role") == FIT)

    @property
    def validation_rows(self) -> DataFrame:
        return self.ranked.where(F.col("role") != FIT)


def _prepared(spark: SparkSession, data_dir: str, cache: bool = False) -> _Prepared:
    return _Prepared(_train_rows(spark, data_dir), cache)


def _coefficients(spark: SparkSession, theta: np.ndarray) -> DataFrame:
    return spark.createDataFrame([([float(v) for v in theta[:-1]], float(theta[-1]))],
                                 "weights array<double>, bias double")


def _score(theta: np.ndarray, columns) -> Column:
    total = F.lit(float(theta[-1]))
    for c, w in zip(columns, theta[:-1]):
        total = total + F.col(c) * F.lit(float(w))
    return total


# --- split, scan, projection ---------------------------------------------------------


def _split_with_complete_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    split, _, _ = split_with_subset_positions(read_housing(spark, data_dir), "block_id", _complete_condition(),
                                              "cpos", TRAIN_SIZE, SEED)
    return split


def write_split(split: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the train and test parts as CSV with a header, ``value`` last.

    Each row carries ``pos`` (its position in its part) and, when the split
    has it, ``cpos`` (its position among the complete rows, in split order).
    Both parts are written in one pass.
    """
    extra = ["cpos"] if "cpos" in split.columns else []
    path = f"{out_dir}/parts"
    write_csv(split.select("split", "block_id", "pos", *extra, *COLUMNS), path, partition_by=["split"])
    return f"{path}/split={TRAIN}", f"{path}/split={TEST}"


def housing_train_test_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seeded 75/25 split of the blocks; both parts are written as CSV files."""
    paths = write_split(split_housing(spark, data_dir), out_dir or work_path(spark, "housing_train_test_split"))
    train, test = (read_numeric_csv(spark, path, ["block_id", "pos", *COLUMNS], integer_columns=["block_id", "pos"])
                   .select("block_id", F.lit(part).alias("split"), "pos") for part, path in zip((TRAIN, TEST), paths))
    return train.unionByName(test)


def scan_housing_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write all blocks as CSV with a header and read them back as numbers (fail on junk)."""
    path = path or work_path(spark, "scan_housing_csv")
    write_csv(read_housing(spark, data_dir), path)
    return read_numeric_csv(spark, path, ["block_id", *COLUMNS], integer_columns=["block_id"])


def features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """``block_id``, the 8 features as one vector (nulls kept) and the label."""
    housing = read_housing(spark, data_dir)
    return housing.select("block_id", F.array(*FEATURES).alias("features"), F.col(TARGET).alias("label"))


# --- standardization -----------------------------------------------------------------


def housing_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete train rows renumbered in split order, leading 80% 'fit', rest 'validation'."""
    prep = _prepared(spark, data_dir)
    return prep.ranked.select("block_id", "pos", "role")


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample deviation and scale of each column over complete train rows."""
    return column_stats(_complete_train(spark, data_dir), COLUMNS)


def standardize_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete block standardized with the train statistics."""
    scaler = fit_standardizer(_complete_train(spark, data_dir), COLUMNS)
    return scaler.transform(complete(read_housing(spark, data_dir)), COLUMNS, keep=["block_id"])


def fit_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete train rows standardized with their own statistics."""
    train = _complete_train(spark, data_dir)
    return fit_standardizer(train, COLUMNS).transform(train, COLUMNS, keep=["block_id"])


def unstandardize_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized values of every complete block returned to original units."""
    scaler = fit_standardizer(_complete_train(spark, data_dir), COLUMNS)
    z = scaler.transform(complete(read_housing(spark, data_dir)), [TARGET], keep=["block_id"])
    return z.select("block_id", scaler.inverse(F.col(Z_TARGET), TARGET).alias("value_restored"))


# --- saved-model evaluation --------------------------------------------------------------


def _housing_model_score(spark: SparkSession, data_dir: str) -> Column:
    model = load_model(spark, data_dir, HOUSING_MODEL)
    return dot_literal(F.array(*FEATURES), model.getWeights()) + F.lit(model.getBias())


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE and R2 of a saved model's predictions over complete blocks."""
    scored = complete(read_housing(spark, data_dir)).select(
        TARGET, _housing_model_score(spark, data_dir).alias("prediction"))
    return metrics_of(scored, TARGET, "prediction")


def predictions_csv_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write a saved model's predictions as one headerless column in block order; read back."""
    scored = read_housing(spark, data_dir).select("block_id", _housing_model_score(spark, data_dir)
                                                  .alias("prediction"))
    path = path or work_path(spark, "predictions_csv_roundtrip")
    write_column(scored, "prediction", "block_id", path)
    return read_column(spark, path, "prediction")


# --- mini-batch training -----------------------------------------------------------------


def sample_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """500 seeded batches of 1,000 fit rows drawn with replacement."""
    prep = _prepared(spark, data_dir)
    drawn = draw_batches(prep.fit_rows.select("pos", "block_id"), "pos", prep.f, STEPS, BATCH_SIZE, SEED)
    return drawn.select("step", "draw", "block_id")


def minibatch_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate-scaled MSE gradient of the first batch at zero weights, per coordinate."""
    prep = _prepared(spark, data_dir, cache=True)
    rows = batch_rows(prep.fit_rows, "pos", prep.f, Z_FEATURES, Z_TARGET, 1, BATCH_SIZE, SEED)
    stats = gram(rows, "x", "y", len(FEATURES) + 1)
    prep.release()
    grad = minibatch_update(stats, np.zeros(len(FEATURES) + 1), RATE, BATCH_SIZE)
    return spark.createDataFrame([(i, float(g)) for i, g in enumerate(grad)], "coord int, gradient double")


def _sgd(prep: _Prepared, record=()):
    return train_minibatch(prep.fit_rows, "pos", prep.f, Z_FEATURES, Z_TARGET, STEPS, BATCH_SIZE,
                           RATE, SEED, record)


def sgd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights and bias after 500 mini-batch steps on standardized housing data."""
    prep = _prepared(spark, data_dir, cache=True)
    theta, _ = _sgd(prep)
    prep.release()
    return _coefficients(spark, theta)


def validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation MSE after every 50th update (steps 0, 50, ..., 450)."""
    prep = _prepared(spark, data_dir, cache=True)
    record = list(range(0, STEPS, CURVE_EVERY))
    _, snapshots = _sgd(prep, record)
    val = prep.validation_rows.select(F.array(*Z_FEATURES, F.lit(1.0)).alias("x"), F.col(Z_TARGET).alias("y"))
    stats = gram(val, "x", "y", len(FEATURES) + 1)
    prep.release()
    rows = [(s, mean_squared_error(stats, snapshots[s])) for s in record]
    return spark.createDataFrame(rows, "step int, mse double")


def housing_gd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-batch descent on all standardized complete train rows."""
    prep = _prepared(spark, data_dir, cache=True)
    rows = prep.ranked.select(F.array(*Z_FEATURES, F.lit(1.0)).alias("x"), F.col(Z_TARGET).alias("y"))
    stats = gram(rows, "x", "y", len(FEATURES) + 1)
    prep.release()
    theta = full_batch_descent(stats, np.zeros(len(FEATURES) + 1), GD_STEP_SIZE, GD_ITERATIONS)
    return _coefficients(spark, theta)


# --- the end-to-end workflow ------------------------------------------------------------


def run_workflow(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict:
    """Split to CSV, read back, standardize, train by SGD, predict and evaluate the test part.

    Returns ``predictions`` (block_id, pos, prediction), ``metrics`` (n, mse,
    r2) and the folder holding the train, test, predictions and metrics files.
    """
    out_dir = out_dir or work_path(spark, "housing_regression_workflow")
    train_path, test_path = write_split(_split_with_complete_positions(spark, data_dir), out_dir)
    csv_columns = ["block_id", "pos", "cpos", *COLUMNS]
    ints = ["block_id", "pos", "cpos"]
    train = complete(read_numeric_csv(spark, train_path, csv_columns, integer_columns=ints))
    test = complete(read_numeric_csv(spark, test_path, csv_columns, integer_columns=ints))
    prep = _Prepared(train, cache=True)
    theta, _ = _sgd(prep)
    prep.release()
    scaler: Standardizer = prep.scaler
    z_score = _score(theta, Z_FEATURES)
    z_test = scaler.transform(test, FEATURES, keep=["block_id", "pos", TARGET])
    predictions = z_test.select("block_id", "pos", TARGET,
                                scaler.inverse(z_score, TARGET).alias("prediction"))
    write_column(predictions, "prediction", "pos", f"{out_dir}/predictions")
    metrics_of(predictions, TARGET, "prediction").coalesce(1).write.parquet(f"{out_dir}/metrics")
    return {"predictions": predictions.select("block_id", "pos", "prediction"),
            "metrics": spark.read.parquet(f"{out_dir}/metrics"),
            "out_dir": out_dir}


def housing_regression_workflow(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test-block predictions, in original units; R2 and MSE are written beside them."""
    return run_workflow(spark, data_dir, out_dir)["predictions"]


def housing_workflow_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set n, MSE and R2 of the mini-batch housing workflow."""
    return run_workflow(spark, data_dir)["metrics"]


# --- reference SQL (DuckDB) --------------------------------------------------------

_HASH_SQL = "('0x' || substr(md5('42:' || CAST(block_id AS VARCHAR)), 1, 15))::BIGINT"
_COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL" for c in COLUMNS)

SPLIT_SQL = f"""
hashed AS (SELECT *, {_HASH_SQL} AS hk FROM housing),
ranked AS (SELECT *, row_number() OVER (ORDER BY hk, block_id) - 1 AS gpos, count(*) OVER () AS n FROM hashed),
split AS (
  SELECT *, CASE WHEN gpos < floor(0.75 * n) THEN 'train' ELSE 'test' END AS split,
         CAST(CASE WHEN gpos < floor(0.75 * n) THEN gpos ELSE gpos - floor(0.75 * n) END AS BIGINT) AS pos
  FROM ranked
),
train AS (SELECT * FROM split WHERE split = 'train' AND {_COMPLETE_SQL}),
stats AS (SELECT {", ".join(f"avg({c}) AS m_{c}, coalesce(nullif(stddev_samp({c}), 0), 1.0) AS s_{c}"
                            for c in COLUMNS)} FROM train)"""

HOUSING_TRAIN_TEST_SPLIT_SQL = f"WITH {SPLIT_SQL} SELECT block_id, split, pos FROM split"

SCAN_HOUSING_CSV_SQL = f"SELECT block_id, {', '.join(COLUMNS)} FROM housing"

FEATURES_AND_LABEL_SQL = f"SELECT block_id, [{', '.join(FEATURES)}] AS features, value AS label FROM housing"

HOLDOUT_SPLIT_SQL = f"""WITH {SPLIT_SQL},
tr AS (SELECT block_id, row_number() OVER (ORDER BY pos) - 1 AS p, count(*) OVER () AS m FROM train)
SELECT block_id, p AS pos, CASE WHEN p < floor(0.8 * m) THEN 'fit' ELSE 'validation' END AS role FROM tr"""

SCALER_STATS_SQL = f"WITH {SPLIT_SQL} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"coalesce(nullif(stddev_samp({c}), 0), 1.0) AS scale FROM train" for c in COLUMNS)

_Z_SQL = ", ".join(f"({c} - m_{c}) / s_{c} AS z_{c}" for c in COLUMNS)

STANDARDIZE_HOUSING_SQL = (f"WITH {SPLIT_SQL} SELECT block_id, {_Z_SQL} FROM housing, stats "
                           f"WHERE {_COMPLETE_SQL}")

FIT_STANDARDIZE_SQL = f"WITH {SPLIT_SQL} SELECT block_id, {_Z_SQL} FROM train, stats"

UNSTANDARDIZE_TARGET_SQL = (f"WITH {SPLIT_SQL} SELECT block_id, ((value - m_value) / s_value) * s_value "
                            f"+ m_value AS value_restored FROM housing, stats WHERE {_COMPLETE_SQL}")

_MODEL_SCORE_SQL = " + ".join(f"{c} * w[{i + 1}]" for i, c in enumerate(FEATURES)) + " + b"

REGRESSION_METRICS_SQL = f"""
WITH m AS (SELECT weights AS w, bias AS b FROM linear_models WHERE model_id = {HOUSING_MODEL}),
p AS (SELECT value, {_MODEL_SCORE_SQL} AS prediction FROM housing, m WHERE {_COMPLETE_SQL})
SELECT count(*) AS n, avg((value - prediction) ^ 2) AS mse,
       CASE WHEN var_pop(value) > 0 THEN 1 - avg((value - prediction) ^ 2) / var_pop(value) END AS r2
FROM p"""

PREDICTIONS_CSV_ROUNDTRIP_SQL = f"""
WITH m AS (SELECT weights AS w, bias AS b FROM linear_models WHERE model_id = {HOUSING_MODEL})
SELECT row_number() OVER (ORDER BY block_id) - 1 AS pos, {_MODEL_SCORE_SQL} AS prediction FROM housing, m"""

_FIT_ROWS_SQL = f"""{SPLIT_SQL},
tr AS (SELECT *, row_number() OVER (ORDER BY pos) - 1 AS p, count(*) OVER () AS m FROM train),
fitrows AS (SELECT tr.*, {_Z_SQL} FROM tr, stats WHERE p < floor(0.8 * m)),
f AS (SELECT count(*) AS f FROM fitrows),
draws AS (
  SELECT CAST(j // 1000 AS INTEGER) AS step, CAST(j % 1000 AS INTEGER) AS draw,
         ('0x' || substr(md5('42:' || CAST(j AS VARCHAR)), 1, 15))::BIGINT % (SELECT f FROM f) AS row_pos
  FROM range(500000) t(j)
)"""

SAMPLE_BATCHES_SQL = f"""WITH {_FIT_ROWS_SQL}
SELECT d.step, d.draw, r.block_id FROM draws d JOIN fitrows r ON d.row_pos = r.p"""

MINIBATCH_GRADIENT_SQL = f"""WITH {_FIT_ROWS_SQL},
b AS (SELECT r.* FROM draws d JOIN fitrows r ON d.row_pos = r.p WHERE d.step = 0)
SELECT CAST(c AS INTEGER) AS coord, 0.001 * (2.0 / 1000) * sum(-z_value * CASE c {' '.join(
    f'WHEN {i} THEN z_{f}' for i, f in enumerate(FEATURES))} ELSE 1.0 END) AS gradient
FROM b, range(9) t(c) GROUP BY c"""

HOUSING_GD_FIT_SQL = gradient_descent_sql(
    f"""{SPLIT_SQL},
rows AS (SELECT [{', '.join(f'({c} - m_{c}) / s_{c}' for c in FEATURES)}] AS f,
                (value - m_value) / s_value AS y FROM train, stats)""",
    len(FEATURES), GD_STEP_SIZE, GD_ITERATIONS)


def _minibatch_sql(d: int, rate: float, batch_size: int, steps: int, final: str | None = None) -> str:
    x = [f"f[{i + 1}]" for i in range(d)] + ["1.0"]
    sums = ", ".join([f"sum({x[i]} * {x[j]}) AS g{i}_{j}" for i in range(d + 1) for j in range(d + 1)]
                     + [f"sum({x[i]} * y) AS h{i}" for i in range(d + 1)])
    t = [f"t{i}" for i in range(d + 1)]
    updates = ", ".join(
        f"{t[i]} - {rate} * (2.0 / {batch_size}) * (({' + '.join(f'g{i}_{j} * {t[j]}' for j in range(d + 1))})"
        f" - h{i})" for i in range(d + 1))
    z = ", ".join(f"(r.{c} - m_{c}) / s_{c}" for c in FEATURES)
    return f"""WITH RECURSIVE {_FIT_ROWS_SQL.replace(f'fitrows AS (SELECT tr.*, {_Z_SQL} FROM tr, stats',
                                                     'fitrows AS (SELECT tr.* FROM tr')},
batch AS (SELECT d.step, [{z}] AS f, (r.value - m_value) / s_value AS y
          FROM draws d JOIN fitrows r ON d.row_pos = r.p, stats),
bs AS MATERIALIZED (SELECT step, {sums} FROM batch GROUP BY step),
it AS (
  SELECT 0 AS i, {', '.join(f'0.0::DOUBLE AS {c}' for c in t)}
  UNION ALL
  SELECT i + 1, {updates} FROM it JOIN bs ON bs.step = it.i WHERE i < {steps}
)
{final or f"SELECT [{', '.join(t[:-1])}] AS weights, {t[-1]} AS bias FROM it WHERE i = {steps}"}"""


SGD_FIT_SQL = _minibatch_sql(len(FEATURES), RATE, BATCH_SIZE, STEPS)


def _z_score_sql(prefix: str = "") -> str:
    """theta . z + bias for a row with raw columns, standardized with ``stats``."""
    terms = [f"(({prefix}{c} - m_{c}) / s_{c}) * t{i}" for i, c in enumerate(FEATURES)]
    return " + ".join(terms) + f" + t{len(FEATURES)}"


VALIDATION_CURVE_SQL = _minibatch_sql(len(FEATURES), RATE, BATCH_SIZE, STEPS, final=f"""
, val AS (SELECT tr.* FROM tr WHERE p >= floor(0.8 * m))
SELECT CAST(i - 1 AS INTEGER) AS step,
       avg(pow({_z_score_sql('val.')} - (val.value - m_value) / s_value, 2)) AS mse
FROM it, val, stats WHERE i IN ({', '.join(str(s + 1) for s in range(0, STEPS, CURVE_EVERY))})
GROUP BY i""")

_TEST_PREDICTIONS_SQL = f"""
SELECT block_id, pos, ({_z_score_sql()}) * s_value + m_value AS prediction, value
FROM split, stats, (SELECT * FROM it WHERE i = {STEPS}) theta
WHERE split = 'test' AND {_COMPLETE_SQL}"""

HOUSING_REGRESSION_WORKFLOW_SQL = _minibatch_sql(
    len(FEATURES), RATE, BATCH_SIZE, STEPS,
    final=f"SELECT block_id, pos, prediction FROM ({_TEST_PREDICTIONS_SQL})")

HOUSING_WORKFLOW_METRICS_SQL = _minibatch_sql(
    len(FEATURES), RATE, BATCH_SIZE, STEPS,
    final=f"""SELECT count(*) AS n, avg(pow(value - prediction, 2)) AS mse,
       CASE WHEN var_pop(value) > 0 THEN 1 - avg(pow(value - prediction, 2)) / var_pop(value) END AS r2
FROM ({_TEST_PREDICTIONS_SQL})""")
