"""More ways to explain and predict house values: least squares, boosted trees and nearby values."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.ml.gram import gram
from lodestar.operators.metrics import regression_metrics
from lodestar.operators.nearest import nearest_points
from lodestar.operators.scaling import column_stats
from lodestar.operators.splits import TRAIN, in_train_part
from lodestar.plans.housing import FEATURES, SEED, SPLIT_SQL, TARGET, TRAIN_SIZE, complete, read_housing, split_housing
from lodestar.session import work_path

#: Number, depth and learning rate of the boosted trees; deeper ones fit a small table too closely.
TREES, DEPTH, RATE = 150, 2, 0.1
NEIGHBOURS = 5


def housing_boosted_trees(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """``block_id, prediction`` of every complete test block by trees learned from the complete train blocks.

    The model, the predictions and their R2 and MSE are saved under ``path``.
    """
    path = path or work_path(spark, "housing_boosted_trees")
    complete(split_housing(spark, data_dir)).write.parquet(f"{path}/blocks")
    blocks = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(spark.read.parquet(f"{path}/blocks"))
    model = GBTRegressor(labelCol=TARGET, maxIter=TREES, maxDepth=DEPTH, stepSize=RATE, maxBins=64,
                         minInstancesPerNode=10, subsamplingRate=0.7, seed=SEED).fit(
        blocks.where(F.col("split") == TRAIN))
    model.save(f"{path}/model")
    test = model.transform(blocks.where(F.col("split") != TRAIN))
    test.select("block_id", "prediction", TARGET).write.parquet(f"{path}/predictions")
    predictions = spark.read.parquet(f"{path}/predictions")
    regression_metrics(predictions, TARGET, "prediction").coalesce(1).write.parquet(f"{path}/metrics")
    return predictions.select("block_id", "prediction")


def housing_nearby_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """``block_id, nearby_value, farthest_m``: mean value of each block's five nearest train blocks."""
    blocks = read_housing(spark, data_dir).select(
        F.col("block_id").alias("id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), TARGET)
    train = blocks.where(in_train_part(blocks, "id", TRAIN_SIZE, SEED))
    near = nearest_points(blocks, train, NEIGHBOURS)
    values = near.join(train.select(F.col("id").alias("point"), TARGET), "point").groupBy("id").agg(
        F.avg(TARGET).alias("nearby_value"), F.max("metres").alias("farthest_m"))
    return blocks.select("id").join(values, "id", "left").select(F.col("id").alias("block_id"), "nearby_value", "farthest_m")


def housing_least_squares(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Coefficient, standard error and t value of each feature over all complete blocks.

    One pass sums the products of the standardized columns, which keeps the
    small system well conditioned; its solution is turned back to the
    features' own units.  Without a unique solution all values are null.  R2 is
    saved under ``path``.
    """
    rows = complete(read_housing(spark, data_dir))
    names, d = [*FEATURES, "intercept"], len(FEATURES) + 1
    found = {row["column_name"]: row for row in column_stats(rows, FEATURES).collect()}
    n, r2 = found[FEATURES[0]]["n"], None
    values = [(None, None, None)] * d
    if n > d:
        mean, scale = (np.array([found[c][name] for c in FEATURES]) for name in ("mean", "scale"))
        scaled = [(F.col(c) - float(m)) / float(s) for c, m, s in zip(FEATURES, mean, scale)]
        stats = gram(rows.select(F.array(*scaled, F.lit(1.0)).alias("x"), F.col(TARGET).alias("y")), "x", "y", d)
        if np.linalg.matrix_rank(stats.xx, hermitian=True) == d:
            turn = np.diag([*(1 / scale), 1.0])  # scaled x = turn @ x, with the means in its last column
            turn[:-1, -1] = -mean / scale
            inverse = np.linalg.inv(stats.xx)
            fitted = inverse @ stats.xy
            # the errors' squares once more over the rows: sums of products would cancel
            error = F.col(TARGET) - sum((x * float(w) for x, w in zip(scaled, fitted)), F.lit(float(fitted[-1])))
            left, spread = rows.agg(F.sum(error * error), F.var_pop(TARGET) * F.count(F.lit(1))).first()
            coefficient = turn.T @ fitted
            std_error = np.sqrt(left / (n - d) * np.diag(turn.T @ inverse @ turn))
            with np.errstate(divide="ignore", invalid="ignore"):
                values = list(zip(coefficient.tolist(), std_error.tolist(), (coefficient / std_error).tolist()))
            r2 = 1 - left / spread if spread else None
    spark.createDataFrame([(n, r2)], "n bigint, r2 double").coalesce(1).write.parquet(
        path or work_path(spark, "housing_least_squares"))
    return spark.createDataFrame([(name, *value) for name, value in zip(names, values)],
                                 "column_name string, coefficient double, std_error double, t_value double")


HOUSING_NEARBY_VALUES_SQL = f"""
WITH {SPLIT_SQL},
points AS (SELECT block_id AS id, latitude AS lat, longitude AS lon, value, split FROM split
           WHERE isfinite(latitude) AND isfinite(longitude)),
near AS (
  SELECT a.id, b.value, CAST(round(2 * 6371000.0 * asin(sqrt(least(1.0,
           sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)))) AS BIGINT) AS metres
  FROM points a JOIN points b ON b.split = 'train' AND a.id <> b.id
  QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY metres, b.id) <= 5),
means AS (SELECT id, avg(value) AS nearby_value, max(metres) AS farthest_m FROM near GROUP BY id)
SELECT block_id, nearby_value, farthest_m FROM housing LEFT JOIN means ON id = block_id"""
