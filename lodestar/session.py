"""Session helpers: building a session and locating the shared work folder.

Jobs that must write intermediate tables, CSV files, saved models or streaming
checkpoints put them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so it
survives the loss of any one of them.  Without the setting, jobs on a cluster
raise an error; only a session in local mode gets a folder on this machine.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


#: SQL settings the jobs are tuned for; each yields to the same setting of the submitted application.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    What the cluster or ``spark-submit`` sets stays as it is: the master, the
    number of shuffle partitions and the name are only set when given here,
    and ``DEFAULTS`` fill in what nobody set.

    Adaptive execution is on so that shuffle partitions are coalesced and
    skewed join partitions split at run time; the session time zone is UTC
    because every timestamp in the tables is UTC.  Streaming state lives in
    RocksDB with changelog checkpoints, so large de-duplication state is kept
    off the JVM heap and each micro-batch checkpoints only its changes.
    """
    given = dict(extra or {})
    if master:
        given |= {"spark.master": master, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    if shuffle_partitions:
        given["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if app_name:
        given["spark.app.name"] = app_name
    spark = SparkSession.builder.config(map=given).getOrCreate()
    submitted = spark.sparkContext.getConf()
    for key, value in DEFAULTS.items():
        if not submitted.contains(key):
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Reads the session configuration first and the context's checkpoint
    directory second.  A session running in local mode without either gets a
    fresh folder of its own (everything runs on this machine then); on a
    cluster a missing setting is an error, because a machine-local folder
    would not be visible to the executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; configure a shared folder for "
                "intermediate tables, checkpoints and written outputs")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lodestar-"))
        root = spark.sparkContext.getCheckpointDir()
    return str(root).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    root = ensure_checkpoint_dir(spark)
    return f"{root}/lodestar/{job}/{uuid.uuid4().hex}"
