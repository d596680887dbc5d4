"""Stored tables that grow version by version, so loads can be repeated.

Every load writes its rows to a new folder of its own and then publishes the
folder with one row in the table's manifest.  The manifest row is a single
file that appears at once, and readers only read published folders: a load
that stops half-way leaves no trace in the table, and running it again
publishes its version then.  A published version is never changed.

A *complete* version holds the whole table.  Other versions hold the rows that
a load adds; they are read together with all versions back to the last
complete one.  ``compact`` writes a complete copy of the current version, so
that reads stay short.  Unused folders are left to the operator of the storage.

Histories that are looked up by key are stored in buckets of keys, and a lookup
reads the buckets of its keys only.  Totals are stored as changes that readers
add up.  Both compact themselves every ``COMPACT_EVERY`` versions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "version bigint, folder string, complete boolean"
#: Folders over which a load of a history spreads its keys.
BUCKETS = 64
COMPACT_EVERY = 20


def _published(spark: SparkSession, path: str) -> dict[tuple[int, bool], str]:
    """Folder of each (version, complete): one manifest row per load."""
    try:
        rows = spark.read.schema(MANIFEST).parquet(f"{path}/manifest").collect()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    # of two loads that published the same version at once, all readers take the same one
    return {(r["version"], r["complete"]): r["folder"] for r in sorted(rows, key=lambda r: r["folder"], reverse=True)}


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Committed version numbers, ascending (empty for a new table)."""
    return sorted({version for version, _ in _published(spark, path)})


def next_version(spark: SparkSession, path: str) -> int:
    return max(committed_versions(spark, path), default=0) + 1


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    """All rows stored up to ``version``, back to the last complete version."""
    published = _published(spark, path)
    start = max((v for v, complete in published if complete and v <= version), default=0)
    folders = [folder for (v, complete), folder in published.items()
               if (v == start and complete) or (start < v <= version and not complete)]
    reader = spark.read.option("basePath", f"{path}/data")
    return reader.parquet(*[f"{path}/{folder}" for folder in sorted(folders)]).drop("load")


def read_added(spark: SparkSession, path: str, version: int, schema: str) -> DataFrame:
    """The rows that the load of ``version`` has added, without those before."""
    return spark.read.schema(schema).parquet(f"{path}/{_published(spark, path)[version, False]}")


def read_current(spark: SparkSession, path: str, below: int | None = None) -> DataFrame | None:
    """Rows of the greatest committed version (only versions ``< below`` if given), or None."""
    versions = [v for v in committed_versions(spark, path) if below is None or v < below]
    return read_version(spark, path, versions[-1]) if versions else None


def _publish(df: DataFrame, path: str, version: int, complete: bool, partition_by: Sequence[str] = ()) -> None:
    spark = df.sparkSession
    folder = f"data/load={version}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(f"{path}/{folder}")
    row = spark.createDataFrame([(version, folder, complete)], MANIFEST).coalesce(1)
    row.write.mode("append").parquet(f"{path}/manifest")
    if _published(spark, path)[version, complete] != folder:
        raise RuntimeError(f"another load published version {version} of {path} at the same time; run this one again")


def commit_version(df: DataFrame, path: str, version: int, complete: bool = True,
                   partition_by: Sequence[str] = ()) -> bool:
    """Store ``df`` as ``version`` unless that version is already committed.

    A replayed load or micro-batch finds its version in place and leaves it
    unchanged.  Returns whether this call stored the version.
    """
    if version in committed_versions(df.sparkSession, path):
        return False
    _publish(df, path, version, complete, partition_by)
    return True


def compact(spark: SparkSession, path: str, resolve: Callable[[DataFrame], DataFrame],
            partition_by: Sequence[str] = ()) -> None:
    """Store the current version as a complete one; ``resolve`` reduces its rows to those that count."""
    published = _published(spark, path)
    version = max((v for v, _ in published), default=0)
    if version and (version, True) not in published:
        _publish(resolve(read_version(spark, path, version)), path, version, True, partition_by)


def _in_buckets(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` by bucket of ``key``, in tasks of even size."""
    return rows.withColumn("bucket", _bucket(key)).hint("rebalance", "bucket")


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def find_history(spark: SparkSession, path: str, keys: DataFrame, key: str, below: int) -> DataFrame | None:
    """Rows of ``keys`` stored before version ``below``, or None if there are no versions; reads their buckets only."""
    stored = read_current(spark, path, below=below)
    if stored is None:
        return None
    buckets = [row[0] for row in keys.select(_bucket(key)).distinct().collect()]  # BUCKETS at most
    return stored.where(F.col("bucket").isin(buckets)).drop("bucket").join(keys.select(key), key, "left_semi")


def add_history(spark: SparkSession, path: str, rows: DataFrame, key: str, version: int,
                resolve: Callable[[DataFrame], DataFrame]) -> None:
    """Store ``rows`` as ``version``; ``resolve`` reduces a history to the rows that count."""
    if version % COMPACT_EVERY == 0:
        compact(spark, path, lambda stored: _in_buckets(resolve(stored.drop("bucket")), key), ["bucket"])
    commit_version(_in_buckets(rows, key), path, version, complete=False, partition_by=["bucket"])


def merge_by_key(spark: SparkSession, path: str, updates: DataFrame, keys: list[str],
                 version: int) -> None:
    """Commit ``version`` = the greatest earlier version with ``updates`` replacing its keys.

    Meant for small tables.  Replaying the same ``version`` with the same
    updates gives the same content.
    """
    base = read_current(spark, path, below=version)
    if base is None:
        commit_version(updates, path, version)
        return
    # one pass over the updates: of each key's rows, those of the updates win
    both = base.withColumn("_new", F.lit(0)).unionByName(updates.select(*base.columns).withColumn("_new", F.lit(1)))
    rest = [c for c in base.columns if c not in keys]
    latest = both.groupBy(*keys).agg(F.max_by(F.struct(*rest), "_new").alias("_row"))
    commit_version(latest.select(*keys, "_row.*").select(*base.columns), path, version)


def add_by_key(spark: SparkSession, path: str, changes: DataFrame, keys: list[str], sums: list[str],
               version: int) -> None:
    """Store the sums of ``changes`` per key as ``version``, for ``read_totals`` to add up."""
    if version % COMPACT_EVERY == 0:
        compact(spark, path, lambda stored: _totals(stored, keys, sums).where(F.col(sums[0]) > 0))
    commit_version(_totals(changes, keys, sums), path, version, complete=False)


def read_totals(spark: SparkSession, path: str, keys: list[str], sums: list[str], version: int) -> DataFrame:
    """Sums per key of all changes up to ``version``, without keys whose first sum has fallen to zero."""
    return _totals(read_version(spark, path, version), keys, sums).where(F.col(sums[0]) > 0)


def _totals(rows: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])
