"""Consecutive 0-based positions in a global order, without a one-partition window.

``row_number() over (order by k)`` sends every row to a single task.  Here the
rows are range-partitioned on the order key and sorted inside each partition;
each row takes its index inside its partition, and the partition sizes - one
small number per partition, the only data that reaches the driver - give the
offset of each partition.  The tagged rows are checkpointed to the shared
checkpoint folder first: range boundaries are sampled, so the counting job and
the numbering job must read the same materialized partitions, and the
checkpoint also survives the loss of executors.

The order key must be unique (append a unique column to break ties); then the
positions do not depend on the input's partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import ensure_checkpoint_dir


def store_row_ids(df: DataFrame, path: str, id_col: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` with a distinct integer ``id_col`` per row, and read it from there.

    For rows without a key or an order.  The ids depend on how the rows were
    split into tasks, so they are only the same on every read because they are
    stored; equal rows get different ids.  Nothing is shuffled.
    """
    df.withColumn(id_col, F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _partition_count(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def assign_positions(df: DataFrame, order: Sequence[str | Column], pos_col: str = "pos",
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``pos_col`` = 0-based rank of each row by the unique ``order`` key.

    The result is materialized in the checkpoint folder; its rows come out in
    ``order``, range-partitioned, so later sorts by the same key are cheap.
    """
    return positions_and_count(df, order, pos_col, num_partitions)[0]


def positions_and_count(df: DataFrame, order: Sequence[str | Column], pos_col: str = "pos",
                        num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """``assign_positions`` together with the number of rows."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = _partition_count(df, num_partitions)
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = ranged.select("*", F.spark_partition_id().alias("_part"),
                           F.monotonically_increasing_id().alias("_mid")).checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_c"),
                                        F.min("_mid").alias("_first")).collect()
    shifts, offset = [], 0
    for r in sorted(sizes, key=lambda r: r["_part"]):
        shifts.append((r["_part"], offset - r["_first"]))
        offset += r["_c"]
    # One row per non-empty partition: a size bound by the partition count.
    table = spark.createDataFrame(shifts, "_part int, _shift bigint")
    positioned = tagged.join(F.broadcast(table), "_part").withColumn(pos_col, F.col("_mid") + F.col("_shift"))
    return positioned.drop("_part", "_mid", "_shift"), offset


# Hash buckets used by ``positions_by_uniform_hash``: 2^16 fixed-width ranges.
HASH_BUCKET_BITS = 16


def positions_by_uniform_hash(df: DataFrame, hash_col: str, tie_col: str, pos_col: str = "pos",
                              hash_bits: int = 60, flags: dict[str, Column] | None = None):
    """Positions in ``(hash_col, tie_col)`` order when the hash is uniform on [0, 2^hash_bits).

    ``(hash_col, tie_col)`` must be unique.  Fixed-width hash ranges are
    balanced by construction, so no sampling and no materialization are
    needed: one job counts the rows of each range (at most 2^16 numbers per
    counter reach the driver), and the final pass numbers rows inside each
    range with a window partitioned by range, adding the range's offset from
    a broadcast table of at most 2^16 rows.  Deterministic for any input
    order or partitioning.

    ``flags`` maps output names to boolean columns; each output holds the
    position of the row among the flagged rows (meaningful for flagged rows),
    from the same counting job and window.  Returns the numbered rows, the
    row count and ``{name: flagged row count}``.
    """
    spark = df.sparkSession
    flags = flags or {}
    bucket = F.shiftright(F.col(hash_col), hash_bits - HASH_BUCKET_BITS)
    tagged = df.withColumn("_bucket", bucket)
    for i, cond in enumerate(flags.values()):
        tagged = tagged.withColumn(f"_flag{i}", F.when(cond, 1).otherwise(0))
    counters = [F.count(F.lit(1)).alias("_c")] + [F.sum(f"_flag{i}").alias(f"_c{i}") for i in range(len(flags))]
    counts = sorted(tagged.groupBy("_bucket").agg(*counters).collect(), key=lambda r: r["_bucket"])
    names = ["_c"] + [f"_c{i}" for i in range(len(flags))]
    running = dict.fromkeys(names, 0)
    offsets = []
    for r in counts:
        offsets.append((r["_bucket"], *[running[c] for c in names]))
        for c in names:
            running[c] += r[c]
    schema = "_bucket bigint, _offset bigint" + "".join(f", _offset{i} bigint" for i in range(len(flags)))
    table = spark.createDataFrame(offsets, schema)
    within = Window.partitionBy("_bucket").orderBy(hash_col, tie_col)
    numbered = tagged.join(F.broadcast(table), "_bucket").withColumn(
        pos_col, F.row_number().over(within) - 1 + F.col("_offset"))
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for i, name in enumerate(flags):
        numbered = numbered.withColumn(
            name, F.sum(f"_flag{i}").over(upto) - F.col(f"_flag{i}") + F.col(f"_offset{i}"))
    dropped = ["_bucket", "_offset"] + [f"_{k}{i}" for i in range(len(flags)) for k in ("flag", "offset")]
    totals = {name: running[f"_c{i}"] for i, name in enumerate(flags)}
    return numbered.drop(*dropped), running["_c"], totals
