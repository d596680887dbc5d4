"""Seeded mini-batch draws: uniform, with replacement, a new batch per step.

Draw j (0-based, over all steps) picks row ``seeded_hash(seed, j) mod f`` of
the f rows numbered 0..f-1; step s uses draws ``s*B .. s*B + B - 1``.  The
draws are generated with ``spark.range`` (partitioned, never on the driver)
and attached to their rows with an equi-join on the row number, so the
result is the same for every run and partitioning.  All batches are drawn up
front: they do not depend on the model, which lets training aggregate every
batch in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.hashing import seeded_hash


def draw_positions(spark: SparkSession, steps: int, batch_size: int, population: int,
                   seed: int = 42) -> DataFrame:
    """``step, draw, row_pos`` for every draw of every step."""
    if population <= 0:
        raise ValueError("cannot sample from an empty table")
    j = F.col("id")
    draws = spark.range(steps * batch_size)
    return draws.select(
        (j / batch_size).cast("int").alias("step"),
        (j % batch_size).cast("int").alias("draw"),
        F.pmod(seeded_hash(seed, j), F.lit(population)).alias("row_pos"),
    )


# Draw tables up to this many rows (16 bytes each) are broadcast, so the
# sampled table streams through a hash join instead of being shuffled.
BROADCAST_DRAWS_LIMIT = 4_000_000


def sample_batches(rows: DataFrame, pos_col: str, population: int, steps: int, batch_size: int,
                   seed: int = 42) -> DataFrame:
    """Attach the drawn rows (all columns of ``rows``) to ``step, draw``.

    The draw table's size is fixed by ``steps * batch_size``, not by the
    data.  When the sampled table is the larger side and the draws are
    within ``BROADCAST_DRAWS_LIMIT``, the draws are broadcast and the table
    is read once without a shuffle; otherwise both sides are shuffled on the
    row number (uniform, so without skew) and adaptive execution may still
    broadcast whichever side turns out small.
    """
    n_draws = steps * batch_size
    draws = draw_positions(rows.sparkSession, steps, batch_size, population, seed)
    if n_draws <= BROADCAST_DRAWS_LIMIT and population > n_draws:
        draws = F.broadcast(draws)
    return rows.withColumnRenamed(pos_col, "row_pos").join(draws, on="row_pos", how="inner")
