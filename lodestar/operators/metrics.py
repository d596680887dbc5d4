"""Regression metrics as one aggregation each.

R2 is ``1 - SS_res / SS_tot`` centered on the evaluated labels, so it can be
negative; it is null when the labels are constant.  (``regr_r2`` is the squared
correlation, a different quantity.)  Since ``SS_res / SS_tot = mse / var_pop``,
both come from one pass; ``var_pop`` is merged stably by the engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: ``n``, ``mse`` and ``r2`` over rows with both values present."""
    rows = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    residual = F.col(label) - F.col(prediction)
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(residual * residual).alias("mse"),
                   F.var_pop(label).alias("_var"))
    r2 = F.when(F.col("_var") > 0, F.lit(1.0) - F.col("mse") / F.col("_var"))
    return agg.select("n", "mse", r2.alias("r2"))
